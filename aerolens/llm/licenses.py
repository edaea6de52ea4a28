"""Recognise licences by the sentences that state them.

A text is cut at full stops and at lines without letters or digits, such as
blank ones and empty comment lines.  Each part is reduced to lower-case letters
and digits, so comment marks go.  Known licence sentences have an identifier.  The identifiers of a
document, in order, are matched against rules, the most specific licences
first; what a rule has used is not matched again.  Tags of the form
``SPDX-License-Identifier: <name>`` state the licences that they name.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.llm.fingerprints import let

#: Words of which every known sentence has at least one.
CUES = r"(?i)licen[sc]|permission|redistribut|warrant|copyright notice|spdx|\bcommons\b|\bcc\b|\bcc0\b|\b[al]?gpl|unencumbered"

#: Comment marks that consist of letters, at the start of a line.
LETTER_MARKS = r"(?im)^[ \t]*(?:dnl|@?rem)(?=\s)"

#: Ends of sentences and of paragraphs.
CUTS = r"\.(?:\s+|$)|\n[^\p{L}\p{N}\n]*\n"

#: Names in an SPDX tag, which ends with its line.
SPDX_TAG = r"(?i)SPDX-Licen[sc]e-Identifier:[ \t]*([A-Za-z0-9.+() \t-]*)"
SPDX_NAME = r"(?<!WITH )(?<![A-Za-z0-9.+-])(?!(?:AND|OR|WITH)\b)[A-Za-z0-9][A-Za-z0-9.+-]*+"

#: Says that a text is not under the licence named next.
DENIAL = (r"\b(?:not|never|no longer|isn t|aren t|wasn t|weren t|can t|cannot)(?: (?:be|been|being|yet|currently|itself))*"
          r" (?:licen[sc]ed|released|distributed|available|provided|published|shared|offered|covered)(?: by| for use)? under\b")

#: Licences of one family: identifier, name in full and for short.
GNU_LICENCES = (("AGPL", "affero general public licen[sc]e|agpl"), ("LGPL", "(?:lesser|library) general public licen[sc]e|lgpl"),
                ("GPL", "general public licen[sc]e|gpl"))
GNU_VERSIONS = {"2.0": "2(?: 0)?", "2.1": "2 1", "3.0": "3(?: 0)?"}


def _gnu_sentences() -> Iterator[tuple[str, str]]:
    """Sentences that put a text under a version of a GNU licence, or under later ones too."""
    for family, name in GNU_LICENCES:
        for version, number in GNU_VERSIONS.items():
            named = (rf"\bunder (?:the )?(?:terms of )?(?:the )?(?:gnu )?(?:{name})(?: as published by the free software foundation)?"
                     rf" ?(?:either )?(?:version |v)?{number}(?! ?[0-9])(?: of the licen[sc]e)?")
            later = r" or (?:at your option )?(?:any )?later\b"
            key = f"{family}_{version.replace('.', '_')}"
            yield f"{key}_LATER", named + later
            yield key, rf"{named}\b(?!{later}| of the licen[sc]e)"


#: Identifier and pattern of each known sentence, as it reads after reduction.
SENTENCES = (
    *_gnu_sentences(),
    ("MIT_NAMED", r"\b(licen[sc]ed|released|distributed|available|provided|published) under (the )?(terms of the )?mit licen[sc]e\b"),
    ("APACHE2_NAMED", r"\b(licen[sc]ed|released|distributed|available|provided|published) under (the )?(terms of the )?apache (software )?licen[sc]e (version )?v?2( 0)?\b"),
    ("BSD_NAMED", r"\b(licen[sc]ed|released|distributed|available|provided|published) under (the )?(terms of the )?(new |modified |[23] clause )?bsd( [23] clause)? licen[sc]e\b"),
    ("MPL2_NAMED", r"\bsubject to the terms of the mozilla public licen[sc]e v(ersion)? ?2 0\b"),
    ("GPL_COPY", r"\byou should have received a copy of the gnu general public licen[sc]e along with\b"),
    ("CC0", r"\bunder (a |the )?(cc0|creative commons zero)\b|\bcc0 1 0 universal\b"),
    ("UNLICENSE", r"\bthis is free and unencumbered software released into the public domain\b|\bunder (the )?unlicense\b"),
    ("BOOST", r"\bunder (the )?(terms of the )?boost software licen[sc]e\b"),
    ("CC_BY_NC4", r"\bunder (a |the )?(cc|creative commons) (by nc|attribution noncommercial) 4 0\b"),
    ("CC_BY_SA4", r"\bunder (a |the )?(cc|creative commons) (by sa|attribution sharealike) 4 0\b"),
    ("CC_BY4", r"\bunder (a |the )?(cc|creative commons) (by|attribution) 4 0\b"),
    ("MIT_GRANT", r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files\b"),
    ("MIT_NOTICE", r"\bthe above copyright notice and this permission notice shall be included in all copies or substantial portions of the software\b"),
    ("AS_IS", r"\b(the|this) software is provided( by .*)? as is\b.*\bwarrant"),
    ("ISC_GRANT", r"\bpermission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted\b"),
    ("BSD_GRANT", r"\bredistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met\b"),
    ("BSD_SOURCE", r"\bredistributions of source code must retain the above copyright notice\b"),
    ("BSD_BINARY", r"\bredistributions in binary form must reproduce the above copyright notice\b"),
    ("BSD_NAMES", r"\bmay (not )?be used to endorse or promote products\b.*\bpermission\b"),
)

#: Licence and the identifiers that state it, in order of precedence.  A comma
#: stands before and after every identifier; others may stand in between.
RULES = (
    ("BSD-3-Clause", r",BSD_GRANT,(?:\w+,)*?BSD_SOURCE,(?:\w+,)*?BSD_BINARY,(?:\w+,)*?BSD_NAMES,(?:AS_IS,)?"),
    ("BSD-2-Clause", r",BSD_GRANT,(?:\w+,)*?BSD_SOURCE,(?:\w+,)*?BSD_BINARY,(?:AS_IS,)?"),
    ("MIT", r",MIT_GRANT,(?:\w+,)*?MIT_NOTICE,(?:AS_IS,)?"),
    ("ISC", r",ISC_GRANT,(?:AS_IS,)?"),
    *((f"{family}-{version}{suffix}", rf",{family}_{version.replace('.', '_')}{mark},(?:GPL_COPY,)?")
      for family, _ in GNU_LICENCES for version in GNU_VERSIONS for suffix, mark in (("-or-later", "_LATER"), ("", ""))),
    ("MIT", r",MIT_NAMED,"),
    ("Apache-2.0", r",APACHE2_NAMED,"),
    ("BSD", r",BSD_NAMED,"),
    ("MPL-2.0", r",MPL2_NAMED,"),
    ("GPL", r",GPL_COPY,"),
    ("CC0-1.0", r",CC0,"),
    ("Unlicense", r",UNLICENSE,"),
    ("BSL-1.0", r",BOOST,"),
    ("CC-BY-NC-4.0", r",CC_BY_NC4,"),
    ("CC-BY-SA-4.0", r",CC_BY_SA4,"),
    ("CC-BY-4.0", r",CC_BY4,"),
)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in its order.

    A part that holds several of them, as where no full stop stands between,
    gives them in the order of ``SENTENCES``.
    """
    plain = F.transform(
        F.filter(F.split(F.regexp_replace(text, LETTER_MARKS, ""), CUTS), lambda s: s.rlike(CUES)),
        lambda s: F.regexp_replace(F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " ")), DENIAL, ""))
    known = lambda s: F.array_compact(F.array(*(F.when(s.rlike(pattern), F.lit(name)) for name, pattern in SENTENCES)))
    return F.flatten(F.transform(plain, known))


def licences(ids: Column) -> Column:
    """Licences that a sequence of identifiers states, each once."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(rule).alias("rule")) for name, rule in RULES))
    start = F.struct(F.concat(F.lit(","), F.array_join(ids, ","), F.lit(",")).alias("left"),
                     F.array().cast("array<string>").alias("found"))
    step = lambda seen, r: F.when(
        F.call_function("regexp_like", seen["left"], r["rule"]),
        F.struct(F.call_function("regexp_replace", seen["left"], r["rule"], F.lit(",")).alias("left"),
                 F.array_append(seen["found"], r["name"]).alias("found"))).otherwise(seen)
    return F.array_distinct(F.aggregate(rules, start, step)["found"])


def tagged_licences(text: Column) -> Column:
    """Licences named in the SPDX tags of a text; exceptions to a licence are left out."""
    tags = F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1))
    return F.flatten(F.transform(tags, lambda t: F.regexp_extract_all(t, F.lit(SPDX_NAME), F.lit(0))))


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` and ``sentences`` (identifiers) of every document.

    Both lists are empty for texts without a known licence sentence or tag, and
    for null and empty ones.  Repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    tagged = F.when(text.rlike("(?i)spdx"), tagged_licences(text)).otherwise(none)
    found = let(F.when(text.rlike(CUES), sentence_ids(text)).otherwise(none), lambda ids: F.struct(
        F.array_distinct(F.concat(tagged, F.when(F.size(ids) > 0, licences(ids)).otherwise(none))).alias("licences"),
        ids.alias("sentences")))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.licences", "found.sentences")
