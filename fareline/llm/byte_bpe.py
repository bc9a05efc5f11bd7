"""Byte-level BPE encoding and decoding with a local rank file.

Very long texts are split before they reach the encoder, only where no match of
the split pattern can cross: a white-space character after a character that is
not white space always starts a new match. The pieces' ids, joined, are the ids
of the whole text. A very long stretch of white space is one match of the pattern, less
its last character if a word follows, and is encoded as such without the pattern. Ids are decoded to raw bytes, so that tokens which hold part
of a character need no repair.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from fareline.llm.common import kept_in_worker, map_texts, text_rows

# The vocabulary's own split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"(?<![{WHITE_SPACE}])[{WHITE_SPACE}]{{{PIECE_CHARS},}}")


def load_encoding(rank_file: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local-ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def text_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``piece_chars`` characters, cut where the encoding is unaffected.

    A stretch without such a place stays whole.
    """
    start = 0
    while len(text) - start > piece_chars:
        cut = SAFE_CUT.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(encoding, text: str) -> list[int]:
    ids: list[int] = []
    start = 0
    for space in LONG_SPACE.finditer(text) if len(text) > PIECE_CHARS else ():
        end = space.end() if space.end() == len(text) else space.end() - 1
        for piece in text_pieces(text[start : space.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += encoding._encode_single_piece(text[space.start() : end])
        start = end
    for piece in text_pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids (array<int>), decoded (binary)`` of every document.

    ``rank_file`` is a path that every executor can open. NULL and empty texts have no ids.
    """

    def encode(texts: list[str]) -> list[tuple[list[int], bytes]]:
        encoding = kept_in_worker(f"ranks {rank_file}", lambda: load_encoding(rank_file))
        ids = [encode_text(encoding, text) for text in texts]
        return [(x, encoding.decode_bytes(x)) for x in ids]

    return map_texts(text_rows(docs, id_col, text_col), encode, "ids array<int>, decoded binary")
