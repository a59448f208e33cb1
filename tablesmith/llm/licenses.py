"""Licence notices in documents, found with Spark functions only.

Each text is read through overlapping windows about twice as long as a notice, so a notice always
lies whole inside one. Windows and notices that share a MinHash value in any of ``BANDS`` bands
are candidates, and the exact share of the notice's shingles inside the window decides. Texts and
windows without any shingle of any notice get no MinHash values, as they cannot pass that last
test. Nothing but the matches is shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..jobs.common import read
from . import rows

WORDS = 5
CONTAINED = 0.75
#: Bands of one MinHash value each. A window that passes the exact test has a Jaccard similarity
#: of at least 1/6 to the notice, so all bands miss it with a chance of (5/6) ** 64, under 1 in 100,000.
BANDS = 64


def _gnu(name: str, short: str, version: str) -> tuple[str, ...]:
    """Statements and the standard notice of a GNU licence."""
    major = version.removesuffix(".0")
    return (f"the {{GNU {name}, version {major}}}", f"the {{GNU {name} v{major}}}", f"{{version {major} of the GNU {name}}}",
            f"under the GNU {short} v{major}", f"under the GNU {short} version {major}",
            "This program is free software: you can redistribute it and/or modify it under the "
            f"{{terms of the GNU {name}}} as published by the Free Software Foundation, either {{version {major} of the License}}")


def _creative_commons(kind: str, name: str, version: str) -> tuple[str, ...]:
    return f"under CC {kind} {version}", f"Creative Commons {name} {version}"


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")

#: Notices by SPDX identifier: the usual one-line statements and the opening terms of the licences.
#: Words in braces tell a licence from its other versions and variants, and must all be there.
NOTICES = {
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
            *(f"{verb} under the MIT License" for verb in ("licensed", "distributed", "available", "provided", "published")),
            "the terms of the MIT License"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",
            *(f"{verb} under the ISC License" for verb in ("licensed", "released", "distributed", "available", "provided", "published")),
            "the terms of the ISC License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "licensed under Apache 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    **{f"GPL-{v}": _gnu("General Public License", "GPL", v) for v in ("2.0", "3.0")},
    **{f"LGPL-{v}": _gnu("Lesser General Public License", "LGPL", v) for v in ("2.1", "3.0")},
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3.0"),
    "MPL-2.0": ("the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "BSD-2-Clause": (_BSD, "under the BSD 2-Clause License"),
    "BSD-3-Clause": (_BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                     "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
                     "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
                     "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "{endorse or promote products derived from this software} without specific prior written permission",
                     "under the BSD 3-Clause License"),
    **{f"CC-{kind}-{v}": _creative_commons(kind, name, v) for v in ("3.0", "4.0") for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}


def shingles(text: Column, length: int = WORDS) -> Column:
    """Fingerprints of all runs of ``length`` words, in order. Words are letters and digits in any
    case; a text of fewer words is one shingle, one without words has none."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - (length - 1), F.least(F.size(w), F.lit(1)))),
                                 lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, length)]))
    return F.transform(F.array(words), runs)[0]


def _bands(window: Column) -> Column:
    """The MinHash value of each band, tagged with its band."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(window, lambda h: F.xxhash64(h, band))).alias("least")))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """``(doc_id, license, contained, first_word)``: each licence whose notice is at least three
    quarters inside a window of a document, with the best share and about where it begins. A licence
    is left out where notices of others explain more of the text at every word that it matches.

    Documents without notices have no row; rows that repeat both id and text count once.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame([(name, text, re.findall(r"\{(.*?)\}", text)) for name, texts in notices.items() for text in texts],
                                   "license string, notice string, telling array<string>")
             .select("license", "notice", F.array_distinct(shingles(F.col("notice"))).alias("wanted"),
                     F.flatten(F.transform("telling", lambda x: shingles(x))).alias("needed"))
             .filter(F.size("wanted") > 0))
    notice_shingles = [r.wanted for r in known.select("wanted").collect()]
    spans = sorted({1 << math.ceil(math.log2(len(wanted))) for wanted in notice_shingles})
    every = F.array(*map(F.lit, sorted({h for wanted in notice_shingles for h in wanted})))
    known = (known.withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int"))
             .withColumn("key", F.explode(_bands(F.col("wanted")))))
    texts = (rows.documents(docs, id_col, text_col).select("doc", rows.text_key(), shingles(F.col("text")).alias("found"))
             .filter(F.arrays_overlap("found", every)))
    windows = (texts.withColumn("span", F.explode(F.array(*map(F.lit, spans))))
               .withColumn("at", F.explode(F.expr("sequence(0, greatest(size(found) - span - 1, 0), span)")))
               .select("doc", "text_key", "span", "at", F.slice("found", F.col("at") + 1, 2 * F.col("span")).alias("window"))
               .filter(F.arrays_overlap("window", every))
               .withColumn("key", F.explode(_bands(F.col("window")))))
    share = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    places = F.filter(F.transform("window", lambda h, i: F.when(F.array_contains("wanted", h), F.col("at") + i)), lambda x: x.isNotNull())
    hits = (windows.join(F.broadcast(known), ["span", "key"]).withColumn("contained", share)
            .filter((F.col("contained") >= CONTAINED) & (F.size(F.array_except("needed", "window")) == 0))
            .groupBy("doc", "text_key", "license", "notice", "at")
            .agg(F.any_value("contained").alias("contained"), F.any_value(F.size(F.array_intersect("window", "wanted"))).alias("n"),
                 F.any_value(places).alias("places")))
    most = F.max("n").over(Window.partitionBy("doc", "text_key", "place"))
    best = F.max(F.struct("contained", (-F.col("at")).alias("at")))
    return (hits.withColumn("place", F.explode("places")).withColumn("most", most).filter("n = most")
            .groupBy("doc", "text_key", "license").agg(best.alias("best"))
            .select(rows.outer_id(), "license", "best.contained", (-F.col("best.at")).cast("long").alias("first_word")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices found in all documents."""
    return find_notices(read(spark, data_dir, "documents"))
