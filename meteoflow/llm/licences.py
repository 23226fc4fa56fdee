"""Licence recognition by sentences: known sentences get an identifier, and ordered rules read the identifiers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.common import small_batches

#: Licences by the names that notices give them, as patterns over normalised words.
NAMES = [
    ("MIT", r"mit|expat"),
    ("Apache-2.0", r"apache( software)?( licen[sc]e)?( v| version)? ?2( 0)?|apache v2( 0)?"),
    ("BSD-3-Clause", r"(3 clause|three clause|new|modified|revised) bsd|bsd (3|three) clause"),
    ("BSD-2-Clause", r"(2 clause|two clause|simplified) bsd|bsd (2|two) clause"),
    ("BSD", r"bsd"),
    ("ISC", r"isc"),
    ("Zlib", r"zlib"),
    ("BSL-1.0", r"boost( software)?( licen[sc]e)?( v| version)? ?1( 0)?( august 17th 2003)?|boost software"),
    ("MPL-2.0", r"(mozilla public licen[sc]e|mpl)( v| version)? ?2( 0)?|(mozilla public licen[sc]e|mpl) v2( 0)?"),
    ("EPL-{n}.0", r"(eclipse public licen[sc]e|epl)( v| version)? ?v?(?P<n>[12])( 0)?"),
    ("Artistic-2.0", r"artistic( licen[sc]e)?( version)? 2( 0)?"),
    ("OFL-1.1", r"(sil )?open font licen[sc]e( version)?( 1 1)?"),
    ("Unlicense", r"unlicense"),
    ("CC0-1.0", r"(creative commons |cc )?(cc0|zero|cc 0)( v)?( 1 0)?( universal)?( public domain dedication)?"),
    ("{kind}GPL-{n}.0{later}", r"(gnu )?(?P<kind>lesser |affero |l|a)?(general public licen[sc]e|gpl)( v| version)? ?v?(?P<n>[123])( 0)?"
                               r"(?P<later> or( at your option)?( any)? (later|newer)( version)?)?"),
    ("CC-BY{nc}{nd}{sa}-{n}.0", r"(creative commons|cc) (attribution|by)(?P<nc> non ?commercial| nc)?(?P<nd> no ?deriv(ative)?s| nd)?(?P<sa> share ?alike| sa)?"
                                r"( licen[sc]e)?( version)? (?P<n>[1-4]) 0( international| unported)?( public)?"),
]
#: How a notice names its licence: as what something is under, or as all that its line or sentence says.
NOTICES = [
    r"((this|the|these|all|our|its|copyright|source|code) ([a-z0-9]+ ){0,8})?(is |are )?(free software )?"
    r"(released|licen[sc]ed|distributed|published|available|provided|covered|offered|shared|subject)( for use)? (under|by|to)"
    r"( the| a| an)?( terms of( the)?| terms and conditions of the)?( permissive| open source)? (?P<name>.+?)( (public )?licen[sc]e)?( see .*)?",
    r"(licen[sc]e )?(the )?(?P<name>.+?) licen[sc]ed?",
    r"licen[sc]e (?P<name>.+)",
    r"(?P<name>(creative commons|cc0|cc by|boost software licen[sc]e|mozilla public licen[sc]e|gnu .*general public licen[sc]e) .*)",
]
#: Identifier of a sentence by a pattern over its normalised words; the first that fits counts. Sentences that
#: only name a licence, in the ways above, are looked for after these.
SENTENCES = [
    ("spdx", r"spdx license identifier (?P<id>.+)"),
    ("apache-2", r"(copyright .*)?(this (file|work|software|project) is )?licensed under the apache license version 2( .*)?"),
    ("apache-comply", r"you may not use this file except in compliance with the license"),
    ("apache-copy", r"you may obtain a copy of the license at.*"),
    ("mit", r"(this \w+ is )?(released|licensed|distributed) under the( terms of the)? mit license"),
    ("mit-grant", r"(copyright .*)?permission is hereby granted free of charge to any person obtaining a copy of this software.*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies.*"),
    ("isc-grant", r"(copyright .*)?permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted.*"),
    ("bsd-grant", r"(copyright .*)?redistribution and use in source and binary forms with or without modification are permitted.*"),
    ("bsd-source", r"(\d |[a-z] )?redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"(\d |[a-z] )?redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-names", r"(\d |[a-z] )?neither the names? of .* may be used to endorse or promote products.*"),
    ("gpl-version", r"(this \w+ is )?(released|licensed|distributed) under the( terms of the)? (?P<id>gnu (lesser |affero )?general public license) v(ersion )?(?P<n>[123])( 0)?"),
    ("gpl-terms", r"this (program|library|file) is free software you can redistribute it and or modify it under the terms of the "
                  r"(?P<id>gnu (lesser |affero )?general public license) as published by the free software foundation "
                  r"either version (?P<n>[123])( 0)? of the license or at your option any later version"),
    ("cc", r"(this \w+ is )?(released |licensed )under( a| the)? (cc|creative commons) (?P<id>by( nc| sa| nd)*) (?P<n>[1-4]) ?0?( license)?"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("cc0-waiver", r"to the extent possible under law .* waived all copyright and related or neighbou?ring rights.*"),
    ("boost-grant", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software.*"),
    ("public-domain", r"this (\w+ )?is( hereby)? (released into|dedicated to|placed in) the public domain"),
    ("reserved", r"all rights reserved"),
]
#: Licence by the identifiers that must follow one another, other known sentences between them allowed; the
#: first rule that fits uses up its sentences. {id} and {n} stand for what the last sentence names.
RULES = [
    ("{id}", ["spdx"]),
    ("Apache-2.0", ["apache-2", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("{id}-{n}.0-or-later", ["gpl-terms"]),
    ("{id}-{n}.0-only", ["gpl-version"]),
    ("CC-{id}-{n}.0", ["cc"]),
    ("{id}", ["named"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("BSL-1.0", ["boost-grant"]),
    ("public-domain", ["public-domain"]),
    ("all-rights-reserved", ["reserved"]),
]
SHORT = {"gnu general public license": "GPL", "gnu lesser general public license": "LGPL", "gnu affero general public license": "AGPL"}
#: Words of which every known sentence has one; a text with none of them is not looked at further. Between
#: words may stand whatever normalised() takes for a gap, such as line breaks and comment marks.
HINTS = re.compile("licen[sc]e|permission|redistribution|all rights|public domain|related or neighbou?ring|creative commons|cc0|neither the name|under (a |the )?(cc|creative)"
                   .replace(" ", "[^a-z0-9]+"), re.I)
#: Sentences end at a full stop and the like before white space, except in "v. 2", and at blank or marked lines.
ENDS = re.compile(r"(?<![ \t(][vV])[.!?](?=\s)|\n\s*\n|\n(?=\s*(?:\d[.)]|[-*]) )")
MARKS = re.compile(r"^[ \t]*(?://|#|\*|/\*|--)+", re.M)
PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES]
NAMED, NOTICED = [(name, re.compile(pattern)) for name, pattern in NAMES], [re.compile(pattern) for pattern in NOTICES]
PARTS = {"nc": "-NC", "nd": "-ND", "sa": "-SA", "later": "-or-later"}


def normalised(sentence: str) -> str:
    """Lower-case words and numbers parted by single spaces."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def named_licence(words: str) -> str | None:
    """The licence that a normalised sentence gives by its name alone; one of over 300 letters says more than that."""
    for notice in NOTICED if len(words) <= 300 else []:
        said = notice.fullmatch(words)
        for name, pattern in NAMED if said else []:
            if found := pattern.fullmatch(said["name"]):
                parts = {k: (v or "").strip() for k, v in found.groupdict().items()}
                parts |= {k: mark if parts.get(k) else "" for k, mark in PARTS.items()}
                if "GPL" in name:
                    parts["kind"], parts["later"] = parts["kind"][:1].upper(), parts["later"] or "-only"
                return name.format(**parts)
    return None


def sentence_ids(text: str) -> list[tuple[str, dict]]:
    """Identifiers of the known sentences in order, each with the names it gives.

    A sentence may be broken over lines, and a line may hold one of its own.
    """
    out = []
    for part in ENDS.split(MARKS.sub(" ", text)):
        if not HINTS.search(part):
            continue
        for candidate in dict.fromkeys([part, *part.split("\n")]):
            words = normalised(candidate)
            found = next(((name, m) for name, p in PATTERNS if (m := p.fullmatch(words))), None)
            if found:
                named = found[1].groupdict()
                if found[0] == "spdx":
                    named["id"] = candidate.partition(":")[2].strip() or named["id"]
                out.append((found[0], named))
                if candidate is part:
                    break
            elif name := named_licence(words):
                out.append(("named", {"id": name}))
                if candidate is part:
                    break
    return out


def licences(found: list[tuple[str, dict]]) -> list[str]:
    """Licences that the rules read from the identifiers, sorted."""
    left, out = list(found), set()
    for name, needed in RULES:
        while True:
            at, i = [], 0
            for want in needed:
                i = next((j for j in range(i, len(left)) if left[j][0] == want), -1) + 1
                if not i:
                    break
                at.append(i - 1)
            if not i:
                break
            named = {k: SHORT.get(v, v.upper().replace(" ", "-") if "cc" in needed else v) for k, v in left[at[-1]][1].items() if v}
            out.add(name.format(**named))
            left = [x for j, x in enumerate(left) if j not in at]
    return sorted(out)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licences (sorted names) and sentences (identifiers of known sentences in order).

    Whole texts are read. Null, empty and other texts without a known sentence
    have empty lists. Repeated rows, and rows without a doc_id, are answered
    each on its own; other columns are ignored.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sentence_ids(t) if t and HINTS.search(t) else [] for t in b.column(1).to_pylist()]
            names = pa.array([licences(x) for x in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([b.column(0), names, pa.array([[i for i, _ in x] for x in found], pa.list_(pa.string()))],
                                             ["doc_id", "licences", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, licences array<string>, sentences array<string>")
