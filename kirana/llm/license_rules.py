"""Licences of documents, recognised sentence by sentence.

Every sentence of a text is normalised and looked up among known licence
sentences.  The identifiers found, in text order, are matched against ordered
rules; each rule needs its identifiers one after the other, other sentences
may lie between.  The first rule that fits a stretch names its licence.

SPDX tags and notices such as "This project is licensed under ..." name their
licence themselves, whatever the project is called; their identifiers are
``spdx:`` or ``notice:`` and the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, as the licences and common notices word them.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-you": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software."
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "bsd-endorse-author": (
        "The name of the author may not be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ),
    "mpl2-title": "Mozilla Public License Version 2.0",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "boost-title": "Boost Software License - Version 1.0",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."
    ),
    "gpl2-free": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version."
    ),
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc0-notice": "Released under CC0 1.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved",
}

#: Licence and the sentences it needs, in order; earlier rules win.
RULES = (
    ("Apache-2.0", ("apache-notice-you", "apache-comply")),
    ("Apache-2.0", ("apache-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-endorse-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-licensed",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("EPL-1.0", ("epl1-title",)),
    ("EPL-2.0", ("epl2-title",)),
    ("BSL-1.0", ("boost-title",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("Unlicense", ("unlicense",)),
    ("all-rights-reserved", ("reserved",)),
)

#: Every known sentence has one of these; other texts are not split at all.
HINTS = re.compile(r"licen[sc]e|permission|redistribution|free software|public domain|public license|(?:released|distributed|available|published|provided)\s+under|\bunder\b.{0,20}gpl|rights\s+reserved", re.I)

_PIECE = re.compile(r"[^\n]+")
_STOP = re.compile(r"(?<=[.;:!?])\s+")
_OTHER = re.compile(r"[^a-z0-9]+")

#: The organisation in the third condition of BSD licences, with whatever marks its lines as comments.
_HOLDER = re.compile(
    r"neither[\W_]+the[\W_]+names?[\W_]+of\b.{1,300}?\bnor[\W_]+the[\W_]+names?[\W_]+of[\W_]+(?:its|their|any|other)[\W_]+contributors", re.I | re.S
)
_SPDX = re.compile(r"SPDX-License-Identifier:\s*([\w.+() -]+)", re.I)
_SPDX_ID = re.compile(r"(?<!with )\b(?!(?:and|or|with)\b)[a-z][\w.-]*\+?", re.I)

_VERSION = r"(?: (?:version|v))? ?v?(\d)(?: (\d))?\b"
#: Names of licences in normalised notices; groups hold the parts that vary.
NAMES = (
    ("gnu", re.compile(
        r"(?:gnu )?(?:(affero|lesser|library) )?(?:general public licen[sc]e|(?:gnu )?([al]?)gpl(?=v?\d|\b))(?: [al]?gpl)?"
        r"(?: as published by the free software foundation)?(?: either)?(?:" + _VERSION + r")?(?: as published by the free software foundation)?"
        r"( of the licen[sc]e| only)?( or (?:at your option )?(?:any )?later)?"
    )),
    ("CC0-1.0", re.compile(r"(?:cc0|creative commons zero)\b(?: v?1 0)?")),
    ("cc", re.compile(
        r"(?:creative commons|cc)(?: (?:by|attribution))((?: (?:nc|noncommercial|non commercial|sa|sharealike|share alike|nd|noderivatives|noderivs|no derivatives))*)"
        r"(?: licen[sc]e)?" + _VERSION
    )),
    ("Apache-2.0", re.compile(r"apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?v?2(?: 0)?\b")),
    ("MIT", re.compile(r"(?:mit|expat)(?: expat| x11)? licen[sc]e|mit(?= (?:or|and) (?:the )?apache)")),
    ("BSD-3-Clause", re.compile(r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)\b")),
    ("BSD-2-Clause", re.compile(r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)\b")),
    ("ISC", re.compile(r"isc licen[sc]e")),
    ("MPL", re.compile(r"(?:mozilla public licen[sc]e|mpl)(?: mpl)?" + _VERSION)),
    ("EPL", re.compile(r"(?:eclipse public licen[sc]e|epl)(?: epl)?" + _VERSION)),
    ("CDDL", re.compile(r"(?:common development and distribution licen[sc]e|cddl)(?: cddl)?" + _VERSION)),
    ("EUPL", re.compile(r"(?:european union public licen[sc]e|eupl)(?: eupl)?" + _VERSION)),
    ("Artistic", re.compile(r"artistic licen[sc]e" + _VERSION)),
    ("BSL-1.0", re.compile(r"boost software licen[sc]e")),
    ("Zlib", re.compile(r"zlib licen[sc]e")),
    ("Unlicense", re.compile(r"unlicense\b")),
)
_UNDER = re.compile(
    r"(?<!not )(?<!not be )\b(?:licen[sc]ed|released|distributed|available|published|provided|covered|modify it|redistribute it)"
    r"(?: to you)? (?:under|by) "
)
_FILLER = re.compile(r"(?:(?:either|both|the|a|an|terms|conditions|and|or|of|licen[sc]e|international) )*")
_VERB = re.compile(r"licen[sc]ed|released|distributed|available|published|provided|covered|modify|redistribute")
#: Lines and sentences over which a notice can run.
_NOTICE_PIECES = 8


def _named(name: str, match: re.Match) -> str:
    if name == "gnu":
        kind, letter, major, minor, only, later = match.groups()
        family = {"affero": "A", "lesser": "L", "library": "L"}.get(kind, (letter or "").upper()) + "GPL"
        if not major:
            return {"GPL": "GPL-1.0", "LGPL": "LGPL-2.0", "AGPL": "AGPL-1.0"}[family] + "-or-later"
        return f"{family}-{major}.{minor or 0}" + ("-or-later" if later else "-only" if only else "")
    if name == "cc":
        terms = match[1].replace("non commercial", "nc").replace("share alike", "sa").replace("no derivatives", "nd").split()
        short = {"noncommercial": "NC", "sharealike": "SA", "noderivatives": "ND", "noderivs": "ND"}
        return "-".join(["CC-BY", *(short.get(t, t.upper()) for t in terms), f"{match[2]}.{match[3] or 0}"])
    return f"{name}-{match[1]}.{match[2] or 0}" if match.re.groups else name


def notice_licences(sentence: str, first: int) -> list[str]:
    """Licences that a normalised notice names, if it begins within the ``first`` characters."""
    out = []
    for under in _UNDER.finditer(sentence):
        if under.start() >= first:
            break
        at = under.end()
        while True:
            at = _FILLER.match(sentence, at).end()
            found = next(((n, m) for n, r in NAMES if (m := r.match(sentence, at))), None)
            if not found:
                break
            out.append(_named(*found))
            # Another name follows only after "and" or "or".
            more = re.compile(r"(?: licen[sc]e)? (?=(?:and|or) )").match(sentence, found[1].end())
            if not more:
                break
            at = more.end()
    return out


def spdx_licences(line: str) -> list[str]:
    """Licences of an SPDX tag; exceptions after WITH are none."""
    tag = _SPDX.search(line)
    ids = _SPDX_ID.findall(re.sub(r"\bwith\s+\S+", " ", tag[1], flags=re.I)) if tag else []
    return [re.sub(r"^([AL]?GPL-[\d.]+)$", r"\1-only", re.sub(r"\+$", "-or-later", i) if "GPL" in i else i) for i in ids]


def normalise(sentence: str) -> str:
    """Lower case, with one space for everything between letters and digits."""
    return _OTHER.sub(" ", sentence.lower()).strip()


class LicenceBook:
    """Sentence identifiers by normalised text, and the beginnings of longer ones."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES) -> None:
        self.ids = {normalise(text): name for name, text in sentences.items()}
        words = [text.split() for text in self.ids]
        self.begins = {" ".join(w[:k]) for w in words for k in range(1, len(w))}
        self.rules = rules

    def sentence_ids(self, text: str) -> list[str]:
        """Identifiers of the known sentences, also of those broken over several lines."""
        text = _HOLDER.sub("Neither the name of the copyright holder nor the names of its contributors", text)
        pieces, tags = [], {}
        for line in _PIECE.findall(text):
            if "spdx" in line.lower() and (ids := spdx_licences(line)):
                tags[len(pieces)] = ids
                pieces.append("")
                continue
            pieces += [p for s in _STOP.split(line) if (p := normalise(re.sub(r"(?<=\d)\+", " or later", s)))]
        found, i = [], 0
        while i < len(pieces):
            if i in tags:
                found += [f"spdx:{name}" for name in tags[i]]
                i += 1
                continue
            j, joined, last = i + 1, pieces[i], None
            while True:
                if joined in self.ids:
                    last = (self.ids[joined], j)
                if joined not in self.begins or j == len(pieces):
                    break
                joined += " " + pieces[j]
                j += 1
            if last:
                found.append(last[0])
            else:
                # The verb and the name may lie on different lines.
                notice = " ".join(pieces[i : i + _NOTICE_PIECES]) if _VERB.search(pieces[i]) else ""
                found += [f"notice:{name}" for name in notice_licences(notice, len(pieces[i]))]
            i = last[1] if last else i + 1
        return found

    def licences(self, ids: list[str]) -> list[str]:
        """Licences in the order of their first sentence; each sentence serves one rule."""
        left = list(enumerate(ids))
        out = [(at, id_.split(":", 1)[1]) for at, id_ in left if ":" in id_]
        for name, needed in self.rules:
            while True:
                used, k = [], 0
                for at, id_ in left:
                    if k < len(needed) and id_ == needed[k]:
                        used.append((at, id_))
                        k += 1
                if k < len(needed):
                    break
                left = [x for x in left if x not in used]
                out.append((used[0][0], name))
        return list(dict.fromkeys(name for _, name in sorted(out)))


def find_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, licences, sentence_ids) for every row; both lists are empty where nothing is known.

    Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = LicenceBook()
        for batch in batches:
            ids = []
            for value in batch.column(1):
                text = value.as_py() or ""
                ids.append(book.sentence_ids(text) if HINTS.search(text) else [])
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([book.licences(x) for x in ids], kind), pa.array(ids, kind)], ["doc_id", "licences", "sentence_ids"]
            )

    given = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return given.mapInArrow(run, "doc_id long, licences array<string>, sentence_ids array<string>")
