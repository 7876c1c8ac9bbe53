"""Licences found in documents by the sentences they are made of.

Sentences are normalised to lower-case words and mapped to the identifiers of
known licence sentences. A notice begins at the first sentence of a rule and
ends where that sentence comes again. A licence is recognised where a notice has
the identifiers of its rule in their order, whatever stands between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Known licence sentences, each with a short identifier.
SENTENCES = {
    "rights": "All rights reserved.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "See the GNU General Public License for more details.",
    "mit-notice": "Released under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice-kept": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "lgpl-free": "This library is free software;",
    "lgpl2-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    "lgpl2-version": "either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-warranty": "See the GNU Lesser General Public License for more details.",
    "agpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-warranty": "See the GNU Affero General Public License for more details.",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsl1-notice": "Distributed under the Boost Software License, Version 1.0.",
    "cc-by-nc4": "Licensed under CC BY-NC 4.0.",
    "cc-by4": "Licensed under CC BY 4.0.",
    "cc-by-sa4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc4-work": "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by4-work": "This work is licensed under the Creative Commons Attribution 4.0 International License.",
    "cc-by-sa4-work": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
}

# Licence, its sentences in order, and the licences it includes.
RULES = [
    ("all-rights-reserved", ["rights"], []),
    ("Apache-2.0", ["apache-notice"], []),
    ("Apache-2.0", ["apache-grant", "apache-comply", "apache-copy", "apache-address"], []),
    ("GPL-3.0", ["gpl3-notice"], []),
    ("GPL-3.0", ["gpl-free", "gpl3-grant", "gpl-warranty"], []),
    ("GPL-2.0", ["gpl2-grant", "gpl2-version", "gpl-warranty"], []),
    ("MIT", ["mit-notice"], []),
    ("MIT", ["mit-grant", "mit-notice-kept"], []),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"], []),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], ["BSD-2-Clause"]),
    ("ISC", ["isc-grant"], []),
    ("Unlicense", ["unlicense-free"], []),
    ("LGPL-2.1", ["lgpl2-grant", "lgpl2-version", "lgpl-warranty"], []),
    ("LGPL-3.0", ["lgpl3-grant", "lgpl-warranty"], []),
    ("AGPL-3.0", ["agpl3-grant", "agpl-warranty"], []),
    ("MPL-2.0", ["mpl2-terms", "mpl2-copy"], []),
    ("EPL-2.0", ["epl2-terms"], []),
    ("CC0-1.0", ["cc0-dedication"], []),
    ("Zlib", ["zlib-grant"], []),
    ("BSL-1.0", ["bsl1-notice"], []),
    ("CC-BY-NC-4.0", ["cc-by-nc4"], []),
    ("CC-BY-4.0", ["cc-by4"], []),
    ("CC-BY-SA-4.0", ["cc-by-sa4"], []),
    ("CC-BY-NC-4.0", ["cc-by-nc4-work"], []),
    ("CC-BY-4.0", ["cc-by4-work"], []),
    ("CC-BY-SA-4.0", ["cc-by-sa4-work"], []),
]

# Each licence also has a tag, which is a sentence and a rule by itself. The GNU
# licences have two more, for one version and for later ones too.
TAG = "SPDX-License-Identifier: "
for _license in sorted({license for license, _, _ in RULES} - {"all-rights-reserved"}):
    for _form in ("", "-only", "-or-later") if "GPL" in _license else ("",):
        SENTENCES[f"spdx-{_license}{_form}"] = f"{TAG}{_license}{_form}"
        RULES.append((_license, [f"spdx-{_license}{_form}"], []))

# A sentence ends at its mark before white space, at a line without letters and
# digits (empty, or only comment marks), and before and after a web address that
# a known sentence leads to. White space comes first, so that other characters
# cost one comparison.
SENTENCE_END = r"\s(?:(?<=[.!?:;]\s)(?<!-Identifier:\s)\s*|(?<=/LICENSE-2\.0\s)\s*|(?=https?://)|(?<=\n)[^\p{L}\p{N}\n]*\n)"


def normalised(sentence):
    """The sentence's letters and digits in lower case, with one space between words.

    Web addresses are the same with http and https.
    """
    plain = F.replace(F.lower(sentence), F.lit("https://"), F.lit("http://"))
    return F.btrim(F.regexp_replace(plain, "[^a-z0-9]+", " "))


def known_sentences(spark: SparkSession) -> DataFrame:
    """One row for each known sentence: its normalised form and identifier."""
    rows = [F.struct(F.lit(text).alias("text"), F.lit(name).alias("name")) for name, text in SENTENCES.items()]
    return spark.range(1).select(F.inline(F.array(*rows))).select(normalised(F.col("text")).alias("sentence"), "name")


def strings(values):
    return F.array(*map(F.lit, values)).cast("array<string>")


def notice_licenses(sentences, name, place):
    """Licences of the notice that begins with the sentence ``name`` at ``place``."""
    first = sorted({names[0] for _, names, _ in RULES})
    rule = lambda license, names, included: F.struct(F.lit(license).alias("license"), strings(names[1:]).alias("more"), strings(included).alias("included"))
    rules = F.create_map(*(x for start in first for x in (F.lit(start), F.array(*(rule(*r) for r in RULES if r[1][0] == start)))))
    later = F.slice(sentences, place + 2, F.size(sentences))
    again = F.array_position(later, name)
    notice = F.when(again > 0, F.slice(later, F.lit(1), (again - 1).cast("int"))).otherwise(later)
    onward = lambda left, wanted: F.when(F.array_contains(left, wanted), F.slice(left, (F.array_position(left, wanted) + 1).cast("int"), F.size(left)))
    held = F.filter(F.coalesce(F.try_element_at(rules, name), F.array().cast("array<struct<license:string,more:array<string>,included:array<string>>>")),
                    lambda r: F.aggregate(r["more"], notice, onward).isNotNull())
    return F.array_except(F.transform(held, lambda r: r["license"]), F.flatten(F.transform(held, lambda r: r["included"])))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Documents with a known licence sentence: doc_id, licenses and sentences.

    ``licenses`` are the recognised licences by name, and ``sentences`` the
    identifiers in the order of the text. A sentence may run over several
    lines, and a line may also be a sentence without a mark before it. A
    licence that includes another one replaces it within a notice. Null and empty texts have
    no sentences. Repeated rows count as one document.
    """
    sentences = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", SENTENCE_END)).alias("i", "sentence"))
    by_line = F.when(F.contains("sentence", F.lit("\n")), F.concat(F.array("sentence"), F.split("sentence", "\n"))).otherwise(F.array("sentence"))
    units = sentences.select("doc_id", "text_hash", "i", F.posexplode(by_line).alias("j", "unit"))
    found = units.select("doc_id", "text_hash", "i", "j", normalised(F.col("unit")).alias("sentence")).join(F.broadcast(known_sentences(docs.sparkSession)), "sentence")
    ordered = found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("i", "j", "name"))).getField("name").alias("sentences"))
    licenses = F.flatten(F.transform("sentences", lambda name, place: notice_licenses(F.col("sentences"), name, place)))
    return ordered.select("doc_id", F.array_sort(F.array_distinct(licenses)).alias("licenses"), "sentences")
