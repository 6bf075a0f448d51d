"""Licence notices in documents, by sentences and the order they come in.

Texts are cut into sentences, normalised to lower-case words, and sentences known from
licence texts are replaced by identifiers; everything else drops out.  A licence is
found where its sentence identifiers occur in order.  All of it is one projection of
DataFrame functions: no shuffle, and one row for each document.

Sentences end at a full stop before white space.  Line ends are read in three ways: as
ends, since notices stand on lines of their own; as spaces, since licence texts are
wrapped; and as spaces but for blank lines and the ends of copyright lines, since those
part a licence text from what stands before it.  Known sentences that have a blank line
or a list number inside are listed whole and in parts.  Null and empty texts have no
sentences and no licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and usual notices, normalised, with their identifiers.
SENTENCES = {
    "all rights reserved": "all-rights-reserved",
    "licensed under the apache license version 2.0": "apache-notice",
    "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license": "apache-header",
    "you may obtain a copy of the license at http www.apache.org licenses license 2.0 unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-basis",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-basis",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-permission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "this work is licensed under the gnu general public license version 2": "gpl-2-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3-grant",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2-grant",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "gpl-warranty",
    "licensed under cc by 4.0": "cc-by-notice",
    "licensed under cc by sa 4.0": "cc-by-sa-notice",
    "licensed under cc by nc 4.0": "cc-by-nc-notice",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-notice",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "cc-by-sa-notice",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "cc-by-nc-notice",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl-2-notice",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2-notice",  # of "v. 2.0"
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met 1": "bsd-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
}
#: Licence rules: the identifiers that must occur in this order.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header", "apache-basis")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-warranty")),
    ("MIT", ("mit-permission", "mit-condition", "mit-warranty")),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("GPL-3.0", ("gpl-3-grant", "gpl-warranty")),
    ("GPL-2.0", ("gpl-2-notice",)),
    ("GPL-2.0", ("gpl-2-grant", "gpl-warranty")),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("Unlicense", ("unlicense-notice",)),
    ("BSD", ("bsd-grant",)),
    ("ISC", ("isc-grant",)),
    ("All rights reserved", ("all-rights-reserved",)),
)


def _identifiers(plain: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a normalised text, in order."""
    known = F.create_map(*[F.lit(part) for pair in SENTENCES.items() for part in pair])
    sentences = F.split(plain, ends)
    words = F.transform(sentences, lambda s: F.trim(F.regexp_replace(s, r"\s+", " ")))
    # A known sentence has 16 characters at least: most others are never looked up.
    shortest, longest = min(map(len, SENTENCES)), max(map(len, SENTENCES))
    likely = F.filter(words, lambda s: F.length(s).between(shortest, longest))
    return F.filter(F.transform(likely, lambda s: F.try_element_at(known, s)), lambda found: found.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers found, in order) and ``licenses`` (sorted names) of every document."""
    # Signs become spaces, but for full stops and line ends.
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^a-z0-9.\n]+", " ")
    # A blank line after each copyright line that has a year or a (c).
    parted = F.regexp_replace("plain", r"(?m)^( *(?:c )?copyright (?:c |[^\n]*\d{4})[^\n]*)$", "$1\n")
    found = docs.select("doc_id", plain.alias("plain")).select(
        "doc_id",
        _identifiers(F.col("plain"), r"\.(?=\s|$)|\n").alias("by_line"),
        _identifiers(F.col("plain"), r"\.(?=\s|$)").alias("wrapped"),
        _identifiers(parted, r"\.(?=\s|$)|\n *\n").alias("parted"),
    )
    readings = ("by_line", "wrapped", "parted")

    def in_order(parts: tuple[str, ...]) -> Column:
        pattern = ",([^;]*,)?".join(parts)
        return F.concat(F.lit(","), F.concat_ws(",;,", *[F.array_join(r, ",") for r in readings]), F.lit(",")).rlike(f",{pattern},")

    names = F.array(*[F.when(in_order(parts), F.lit(name)) for name, parts in RULES])
    most = F.greatest(*map(F.size, readings))
    sentences = F.coalesce(*[F.when(F.size(r) == most, F.col(r)) for r in readings])
    return found.select("doc_id", sentences.alias("sentences"), F.array_sort(F.array_distinct(F.array_compact(names))).alias("licenses"))
