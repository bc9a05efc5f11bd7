"""The licence scan on whole notices that its training texts do not hold."""

from __future__ import annotations

from fareline.llm import license_notices, license_scan

# Made up for the test, in the wording that projects, web pages and books use.
NOTICES = {
    "apache": [
        "We chose the Apache-2.0 license for this repository, so contributions are accepted under it as well.",
        "heron-tools is open source software released under the Apache 2.0 licence.",
        "Copyright 2018 Heron Labs, licensed under the Apache License, Version 2.0",
        "Code samples are licensed under the Apache 2.0 License.",
    ],
    "mit": [
        "Released under MIT.",
        "heron is MIT licensed.",
        "The gem is available as open source under the terms of the MIT License.",
        "Copyright (c) Ada Heron. This project uses the MIT license.",
        "MIT © Ada Heron",
    ],
    "bsd": [
        "This package may be used under the three-clause BSD license.",
        "BSD-3-Clause, see the file LICENSE.",
        "The parser is free for any use under a BSD licence.",
        "Code released under the new BSD license.",
    ],
    "gpl": [
        "License: GPL-2.0-only",
        "The plugin is offered under the GPL, version 2 or any later version.",
        "Heron is free software, licensed under the GNU GPL v3.",
        "This theme, like the blog it runs on, is licensed under the GPL.",
        "This script comes under the GNU General Public License v2, with no warranty.",
    ],
    "lgpl": [
        "The bindings are covered by the LGPL 2.1.",
        "Linking is allowed, as the library is under the GNU Lesser General Public License (LGPL), version 3.",
        "License: LGPL-3.0-only",
    ],
    "agpl": [
        "The server is open source under the AGPL v3.",
        "Heron Cloud is licensed under the GNU Affero General Public License (AGPL).",
        "License: AGPL-3.0",
    ],
    "mpl": [
        "The browser extension is made available under the MPL 2.0 license.",
        "Source files here fall under the Mozilla Public License version 2.",
        "License: MPL-2.0",
    ],
    "cc-by": [
        "Photos by Ada Heron, CC BY 4.0",
        "This article is published under a Creative Commons Attribution licence, which permits reuse with credit.",
        "Our reports may be shared under CC-BY 4.0.",
    ],
    "cc-by-sa": [
        "Maps and tables: CC BY-SA 3.0",
        "Answers by our users are licensed under CC-BY-SA.",
        "The handbook is shared under the Creative Commons Attribution-ShareAlike licence.",
    ],
    "cc-by-nc": [
        "Lecture notes are free for teaching under CC BY-NC 4.0.",
        "This comic is licensed under a Creative Commons Attribution-NonCommercial 2.5 License.",
        "Recordings: CC-BY-NC",
    ],
    "public-domain": [
        "The data are released under CC0.",
        "I hereby place this code in the public domain.",
        "To the extent possible, the museum has waived all rights to these scans under CC0 1.0.",
    ],
    "proprietary": [
        "© 2022 Heron Press. All rights reserved.",
        "This document is proprietary and confidential to Heron Labs.",
        "Copyright 2015 by Ada Heron. All rights reserved. No part of this book may be reproduced.",
    ],
}
NO_NOTICES = [
    "The GPL and the MIT license were both discussed at the conference.",
    "He explained how the Apache License differs from the Mozilla Public License.",
    "Her fishing licence was about to run out.",
    "The pub has been licensed to serve food since May.",
    "Researchers at MIT and in Berlin found the same result.",
    "Why do so few people read the GNU General Public License?",
    "Der Zug kam mit einer Stunde Verspätung, sagte der Verlag mit dem Copyright.",
    "Under the terms of the peace, the river became the border.",
    "The publisher lost the copyright in court.",
    "Licensed under the Eclipse Public License 2.0.",
    "The general public had no permission to enter.",
    "You need a license to redistribute the wine.",
]


def test_notices_are_held_out():
    taught = {text for texts in license_notices.NOTICES.values() for text in texts}
    taught |= {form.format(name) for names in license_notices.NAMES.values() for name in names for form in license_notices.DECLARING}
    overlap = [text for texts in NOTICES.values() for text in texts if text in taught]
    assert len(overlap) <= 3  # the one-word fields, such as "License: MPL-2.0", have no other wording


def test_recall_and_false_alarms_on_unseen_notices(spark):
    texts = [(family, text) for family, notices in NOTICES.items() for text in notices] + [("", text) for text in NO_NOTICES]
    rows = [(i, f"The heron waited.\n{text}\nIt flew at noon.") for i, (_, text) in enumerate(texts)]
    scanned = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {row.doc_id: ",".join(row.licenses) for row in scanned.select("doc_id", "licenses").collect()}
    missed = [(family, text, found[i]) for i, (family, text) in enumerate(texts) if family and found[i] != family]
    false_alarms = [(text, found[i]) for i, (family, text) in enumerate(texts) if not family and found[i]]
    assert len(missed) <= 0.1 * (len(texts) - len(NO_NOTICES)), missed
    assert len(false_alarms) <= 1, false_alarms
