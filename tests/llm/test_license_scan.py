"""Licences are found over line breaks, in order, and without Python in the plan."""

from __future__ import annotations

from aeroframe.llm.license_scan import RULES, SENTENCES, scan_licenses

MIT = """Copyright (c) 2020 X

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Copyright 2020 X

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
GPL3 = """Copyright (C) 2020  X

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD2 = """Copyright (c) 2020, X

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD3 = f"""{BSD2}

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
ISC = """Copyright (c) 2020 X

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
CC = """Copyright 2020 X

This work is licensed under the Creative Commons Attribution{}
4.0 International License. To view a copy of this license, visit
http://creativecommons.org/licenses/."""
LGPL2 = GPL3.replace("This program is free software: ", "This library is free software; ").replace("General", "Lesser General").replace("Foundation, either version 3", "Foundation; either version 2.1").replace("This program", "This library")
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
EPL = """Copyright (c) 2020 X

This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""
CC0 = """To the extent possible under law, the author(s) have dedicated all
copyright and related and neighboring rights to this software to the
public domain worldwide. This software is distributed without any warranty."""
ZLIB = """Copyright (c) 2020 X

This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""
BOOST = """Copyright 2020 X

Distributed under the Boost Software License, Version 1.0.
(See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)"""
HEADERS = [
    ("LGPL-2.1", LGPL2),
    ("LGPL-3.0", GPL3.replace("General", "Lesser General")),
    ("AGPL-3.0", GPL3.replace("General", "Affero General")),
    ("MPL-2.0", MPL),
    ("EPL-2.0", EPL),
    ("CC0-1.0", CC0),
    ("Zlib", ZLIB),
    ("BSL-1.0", BOOST),
    ("MIT", MIT),
    ("Apache-2.0", APACHE),
    ("Apache-2.0", APACHE.replace("http:", "https:")),
    ("GPL-3.0", GPL3),
    ("GPL-2.0", GPL3.replace("software: you", "software; you").replace("Foundation, either version 3", "Foundation; either version 2")),
    ("BSD-2-Clause", BSD2),
    ("BSD-3-Clause", BSD3),
    ("ISC", ISC),
    ("Unlicense", UNLICENSE),
    ("CC-BY-4.0", CC.format("")),
    ("CC-BY-NC-4.0", CC.format("-NonCommercial")),
    ("CC-BY-SA-4.0", CC.format("-ShareAlike")),
    ("all-rights-reserved", "Copyright (c) 2020 X\n\nAll rights reserved."),
]


def test_rules(spark, odd_docs):
    bsd = [SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    wrapped = "\n".join(bsd).replace(" and ", "\nand ").replace(" the ", " the\n  ")
    texts = {
        1: "Some words. Released under the MIT License. More.",
        2: "no mark before\nReleased under the MIT License",
        3: wrapped,
        4: " ".join(bsd[:3]),
        5: " ".join(reversed(bsd)),
        6: "All rights\nreserved.\n\nLICENSED under the Apache License, version 2.0.",
        7: "The MIT License is one of many; released software is another.",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, sentence string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["BSD-3-Clause"], 4: ["BSD-2-Clause"], 5: [], 6: ["Apache-2.0", "all-rights-reserved"]}
    assert scan_licenses(odd_docs).count() == 0 == scan_licenses(docs.limit(0)).count()


def test_every_licence_line_of_the_documents(sample_docs):
    found = {r.doc_id: r.licenses for r in scan_licenses(sample_docs).collect()}
    lines = {"Released under the MIT License.": "MIT", "All rights reserved.": "all-rights-reserved", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    for row in sample_docs.select("doc_id", "text").collect():
        for line, name in lines.items():
            assert (line in row.text.split("\n")) <= (name in found.get(row.doc_id, []))
    assert "Python" not in scan_licenses(sample_docs)._jdf.queryExecution().toString()


def test_published_headers_plain_and_as_comments(spark):
    assert {name for name, _ in HEADERS} == {name for name, _, _ in RULES}
    forms = {
        "plain": lambda text: text,
        "stars": lambda text: "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.split("\n")) + " */\nint x;",
        "hashes": lambda text: "".join(f"# {line}".rstrip() + "\r\n" for line in text.split("\n")) + "import x",
        "slashes": lambda text: "".join(f"// {line}\n" for line in text.split("\n")) + "\nint x;",
        "paragraphs": lambda text: "\n".join(" ".join(part.split()) for part in text.split("\n\n")),
        "one line": lambda text: " ".join(text.replace(" X\n", " X.\n").split()),
    }
    wanted = [(name, form, change(text)) for name, text in HEADERS for form, change in forms.items()]
    docs = spark.createDataFrame([(i, text) for i, (_, _, text) in enumerate(wanted)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert [(name, form) for i, (name, form, _) in enumerate(wanted) if found.get(i) != [name]] == []


def test_two_notices_and_tags(spark):
    texts = [
        (f"{BSD2}\n\n{BSD3}", ["BSD-2-Clause", "BSD-3-Clause"]),
        (f"{BSD3}\n\n{BSD2}", ["BSD-2-Clause", "BSD-3-Clause"]),
        (f"{BSD3}\n\n{BSD3}\n\n{MIT}", ["BSD-3-Clause", "MIT"]),
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */\n# SPDX-License-Identifier: Apache-2.0\n", ["Apache-2.0", "GPL-2.0"]),
        ("SPDX-License-Identifier: is a tag. MIT is a licence.", None),
        ("All rights reserved.\n" * 3000 + BSD2, ["BSD-2-Clause", "all-rights-reserved"]),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in scan_licenses(docs).collect()}
    assert [found.get(i) for i in range(len(texts))] == [names for _, names in texts]
