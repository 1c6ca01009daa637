"""Find licences in texts by their sentences.

Texts and known licence sentences are normalised to plain words, so line breaks,
comment marks and punctuation make no difference.  The known sentences found in
a text make a sequence of sentence ids, in which the licences' rules, ordered
lists of ids, are searched; where several fit, the longest wins.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."]
#: The name before it differs from text to text.
ENDORSEMENT = "may be used to endorse or promote products derived from this software without specific prior written permission."
#: Sentences of licence texts and of the standard notices, in order.
LICENCE_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": [*BSD, ENDORSEMENT],
    "BSD-4-Clause": [*BSD, "All advertising materials mentioning features or use of this software must display the following acknowledgement:", ENDORSEMENT],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "you may not use this file except in compliance with the License."],
}
GNU = {"GPL-2.0": ("General", "2", "June 1991"), "GPL-3.0": ("General", "3", "29 June 2007"),
       "LGPL-2.0": ("Library General", "2", "June 1991"), "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
       "LGPL-3.0": ("Lesser General", "3", "29 June 2007"), "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Sentences, titles and parts of them that each name a licence on their own.
LICENCE_MARKS = {
    "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0 1. Definitions", "Mozilla Public License, version 2.0 1. Definitions"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0",
                "made available under the terms of the Eclipse Public License v. 2.0", "Eclipse Public License - v 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003", "Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"],
    **{licence: [f"GNU {kind} Public License Version {version}, {day}",
                 *(f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License {rest}" for rest in (
                     f"as published by the Free Software Foundation, either version {version} of the License",
                     f"as published by the Free Software Foundation, version {version} of the License",
                     f"as published by the Free Software Foundation, version {version}",
                     f"version {version} as published by the Free Software Foundation"))]
       for licence, (kind, version, day) in GNU.items()},
    **{f"CC-{k}-4.0": [f"Creative Commons {name} 4.0 International {rest}" for rest in ("License", "Public License")]
       for k, name in CREATIVE_COMMONS.items()},
    **{f"CC-{k}-3.0": [f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} 3.0 {rest}" for rest in ("License", "Unported")]
       for k, name in CREATIVE_COMMONS.items()},
}
#: Names that one-sentence notices give to licences, besides their short identifiers.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT Licence"],
    "MIT-0": ["MIT No Attribution"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2", "ALv2"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD", "Modified BSD"],
    "CC0-1.0": ["CC0"],
    **{licence: [f"{name} {before}{version}" for before in ("version ", "v", "v. ", "") for name in (
                    f"GNU {kind} Public License", f"GNU {licence.split('-')[0]}", licence.split("-")[0])]
                + [f"{gnu}{licence.split('-')[0]}v{version}" for gnu in ("GNU ", "")]
       for licence, (kind, version, _) in GNU.items()},
}
#: What comes before a licence's name in a notice.
NOTICES = ("Licensed under", "Released under", "Distributed under", "Available under", "Terms of")
#: What comes before its name or identifier in a tag; ``License:`` is read as ``License is``.
TAGS = ("SPDX-License-Identifier", "License is")


#: Punctuation that tells a notice from a mention, put in words before it is lost: a field
#: name with its colon, and ``licensed`` right after a name.  Both apply to lower-case text.
SPOKEN = {"licen[sc]e[\"']?(?: *:| is )": "license is ", "(?<=[a-z0-9])[ -]licensed(?! under)": " as licence"}
#: The article, which notices use or leave out.
ARTICLE = " the(?= )"


def _normal(sentence: str) -> str:
    words = sentence.lower()
    for pattern, spoken in SPOKEN.items():
        words = re.sub(pattern, spoken, words)
    return re.sub(ARTICLE, "", f" {re.sub('[^a-z0-9]+', ' ', words)} ").strip()


def known_sentences() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Ids of normalised sentences, and for each rule its licence and ids in order."""
    ids, rules = {}, []
    for licence, sentences in LICENCE_TEXTS.items():
        own = [ids.setdefault(_normal(s), f"{licence}:{i}") for i, s in enumerate(sentences, 1)]
        rules.append((licence, own))
    for licence, marks in LICENCE_MARKS.items():
        for i, mark in enumerate(marks, 1):
            rules.append((licence, [ids.setdefault(_normal(mark), f"{licence}:mark{i}")]))
    for licence in sorted({licence for licence, _ in rules} | set(LICENCE_NAMES)):
        names = LICENCE_NAMES.get(licence, [])
        # A short identifier is also an ordinary word at times, unless it has a version.
        in_notices = [*names, licence] if licence[-1].isdigit() else names
        notices = [*product(NOTICES, in_notices), *product(TAGS, [*names, licence]), *product([*names, licence], ["licensed"])]
        for before, after in notices:
            ids.setdefault(_normal(f"{before} {after}"), f"{licence}:notice")
        rules.append((licence, [f"{licence}:notice"]))
    return ids, rules


def _any_of(phrases: list[list[str]]) -> str:
    """A pattern for the longest of several phrases; words that they start with in common are compared once."""
    rests: dict[str, list[list[str]]] = {}
    for first, *rest in filter(None, phrases):
        rests.setdefault(first, []).append(rest)
    if not rests:
        return ""
    options = "|".join(rf"{word}\b{_any_of(rest)}" for word, rest in rests.items())
    return f" (?:{options})" if [] not in phrases else f"(?: (?:{options}))?"


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentence_ids`` for every row of ``docs``.

    ``sentence_ids`` are the recognised sentences in the order of the text,
    ``licences`` the licences whose sentences follow each other among them,
    sorted.  Both are empty for null and empty texts.  Repeated rows each get their
    result.  Of several licences in one tag, the first is recognised.
    """
    ids, rules = known_sentences()
    lookup = F.create_map(*(F.lit(x) for sentence, i in ids.items() for x in (f" {sentence}", i)))
    text = F.lower(F.coalesce("text", F.lit("")))
    for pattern, spoken in SPOKEN.items():
        text = F.regexp_replace(text, pattern, spoken)
    words = F.concat(F.lit(" "), F.regexp_replace(text, "[^a-z0-9]+", " "), F.lit(" "))
    words = F.regexp_replace(F.regexp_replace(words, "^ +", " "), ARTICLE, "")
    found = F.transform(F.regexp_extract_all(words, F.lit(_any_of([s.split() for s in ids])), F.lit(0)),
                        lambda s: F.element_at(lookup, s))
    by_rule = {"".join(f"|{i}" for i in own): licence for licence, own in rules}
    longest_first = "|".join(re.escape(r) for r in sorted(by_rule, key=lambda r: (-r.count("|"), r)))
    licence_of = F.create_map(*(F.lit(x) for pair in by_rule.items() for x in pair))
    sequence = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"))
    matched = F.transform(F.regexp_extract_all(sequence, F.lit(rf"(?:{longest_first})(?=\||$)"), F.lit(0)),
                          lambda r: F.element_at(licence_of, r))
    return (docs.select("doc_id", found.alias("sentence_ids"))
            .select("doc_id", F.sort_array(F.array_distinct(matched)).alias("licences"), "sentence_ids"))
