"""Command-line entry points, run with ``spark-submit`` or ``python -m``."""
