"""Notices of more licence families, tags, and texts that deny a licence."""

from __future__ import annotations

from aerolens.llm.licenses import scan_licences

GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

NOTICES = [
    (GNU.format("Lesser General Public License", "3"), ["LGPL-3.0-or-later"]),
    (GNU.format("Lesser General Public License", "2.1"), ["LGPL-2.1-or-later"]),
    (GNU.format("Affero General Public License", "3"), ["AGPL-3.0-or-later"]),
    (GNU.format("General Public License", "3"), ["GPL-3.0-or-later"]),
    ("Licensed under the GPLv3.", ["GPL-3.0"]),
    ("Licensed under the GNU General Public License v2.0 or later.", ["GPL-2.0-or-later"]),
    ("Licensed under the GNU LGPL version 2.1.", ["LGPL-2.1"]),
    ("// SPDX-License-Identifier: LGPL-2.1-or-later\n// Copyright Example", ["LGPL-2.1-or-later"]),
    ("/* SPDX-License-Identifier: BSD-2-Clause */", ["BSD-2-Clause"]),
    ("# SPDX-License-Identifier: (MIT OR MPL-2.0)\nimport os", ["MIT", "MPL-2.0"]),
    ("# SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0-only"]),
    ("Dedicated to the public under CC0.", ["CC0-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("This is NOT released under the MIT License.", []),
    ("It isn't licensed under the GPLv3.", []),
    ("It is not sold but released under the MIT License.", ["MIT"]),
]


def test_notices(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in scan_licences(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(NOTICES)}
