"""Licence scan: TF-IDF cosine of notices to templates, then inheritance along directories.

Notices are the lines and paragraphs of a file that speak of a licence; a licence file is also
compared as a whole. SPDX identifiers and fields such as "License: MIT" are taken as they stand, and
what a file says it is not licensed under is passed over. Each other notice becomes a sparse TF-IDF
vector and takes the template with the largest cosine; of several notices in a file, long ones that
match well decide. Files without a notice of their own inherit from the licence file in the nearest
directory above.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendkit.llm.storage import saved

GNU = (("GPL-2.0", "program", "General", "2", "June 1991"), ("GPL-3.0", "program", "General", "3", "29 June 2007"),
       ("LGPL-2.1", "library", "Lesser General", "2.1", "February 1999"),
       ("LGPL-3.0", "library", "Lesser General", "3", "29 June 2007"),
       ("AGPL-3.0", "program", "Affero General", "3", "19 November 2007"))
# The notices by which common licences are applied; whole licences are in license_texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    # Both BSD licences begin alike; the third clause tells them apart.
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((name, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} "
             "Public License as published by the Free Software Foundation; either version "
             f"{version} of the License, or (at your option) any later version.") for name, work, kind, version, _ in GNU),
    *((name, f"GNU {kind} Public License Version {version}, {date}") for name, _, kind, version, date in GNU),
)
SPDX = r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+(?: +(?:AND|OR|WITH) +[A-Za-z0-9.+-]+)*)"
NOT_GRANTED = (r"(?is)\b(?:not|no longer)\s+(?:\w+\s+)?(?:licen[cs]ed|released)\s+under\b"
               r".*?(?:[.;](?=\s)|\n\W*\n|\z)")  # up to the end of the sentence or paragraph
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"  # a line without letters, which may hold comment signs
# A line with one of these is taken for a notice.
NOTICE = r"(?i)licen[cs]e|copyright|spdx|permission is hereby|public domain|redistribution and use|endorse or promote"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"


def terms(text: str | Column) -> Column:
    """Lower-case words and numbers; hyphens and inner dots belong to them."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def license_templates() -> list[tuple[str, str]]:
    """Notices and whole texts: (licence, text)."""
    whole = sorted(package_files("trendkit.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return [*TEMPLATES, *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in whole)]


def _stated() -> str:
    """Pattern of a line that only names a licence, as package descriptions have it."""
    names = "|".join(sorted({name.replace(".", r"\.") for name, _ in license_templates()}))
    return rf"""(?m)^\W*[Ll]icen[cs]e["']?\s*[:=]\s*["']?({names})(?:-only|-or-later)?["']?,?\s*$"""


def _weighted(units: DataFrame, keys: list[str], rarity: DataFrame) -> DataFrame:
    """Unit-length TF-IDF vectors as rows (keys, term, weight)."""
    counts = units.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("n"))
    weighted = counts.join(rarity, "term").select(*keys, "term", ((1 + F.log("n")) * F.col("idf")).alias("weight"))
    norms = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, keys).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_notices(files: DataFrame, least_similarity: float) -> DataFrame:
    """The best template of every file with a notice: (path, license, similarity)."""
    lines = (files.where(F.col("text").rlike(NOTICE)).withColumn("text", F.regexp_replace("text", NOT_GRANTED, " "))
             .select("path", F.explode(F.concat(F.split("text", "\n"), F.split("text", PARAGRAPH_END), F.when(
                 F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.array("text"))
                 .otherwise(F.array().cast("array<string>")))).alias("line"))
             .where(F.col("line").rlike(NOTICE) & ~F.col("line").rlike(SPDX)).select("path", terms("line").alias("terms"))
             .select("path", "terms", F.xxhash64("terms").alias("notice")))
    lines = saved(lines, "notices")
    # Many files carry the same notice, so distinct ones are compared.
    notices = saved(lines.groupBy("notice").agg(F.any_value("terms").alias("terms"), F.count("*").alias("files")),
                    "notices-distinct")
    spark = files.sparkSession
    templates = (spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(license_templates())], "template int, license string, text string")
                 .select("template", "license", terms("text").alias("terms")))
    every = notices.select("terms", "files").unionByName(templates.select("terms", F.lit(1).alias("files")))
    total = every.agg(F.sum("files")).first()[0]
    rarity = saved(every.select(F.explode(F.array_distinct("terms")).alias("term"), "files").groupBy("term")
                   .agg((F.log(F.lit(1.0 + total) / (1 + F.sum("files"))) + 1).alias("idf")), "notice-terms")
    ours, theirs = _weighted(notices, ["notice"], rarity), _weighted(templates, ["template", "license"], rarity)
    cosine = (ours.join(F.broadcast(theirs.withColumnRenamed("weight", "other")), "term")
              .groupBy("notice", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("similarity"))
              .where(F.col("similarity") >= least_similarity))
    best = cosine.groupBy("notice").agg(F.max(F.struct("similarity", "license")).alias("best"))
    found = lines.join(best, "notice").select("path", F.struct(
        (F.col("best.similarity") * F.log1p(F.size("terms"))).alias("evidence"), "best.similarity", "best.license").alias("best"))
    name = F.coalesce(*(F.nullif(F.regexp_extract("text", p, 1), F.lit("")) for p in (SPDX, _stated())))
    stated = (files.where(F.col("text").rlike(NOTICE)).withColumn("license", F.regexp_replace(name, r"-(only|or-later)\b", ""))
              .where("license is not null").select("path", F.struct(
                  F.lit(float("inf")).alias("evidence"), F.lit(1.0).alias("similarity"), "license").alias("best")))
    return (found.unionByName(stated).groupBy("path").agg(F.max("best").alias("best"))
            .select("path", "best.license", F.least("best.similarity", F.lit(1.0)).alias("similarity")))


def scan_licenses(files: DataFrame, least_similarity: float = 0.6) -> DataFrame:
    """The licence of every file: (path, license, similarity, inherited_from).

    ``files`` has path (parts joined by "/") and text. A file's own notice comes first; else the
    licence file of its directory or of the nearest one above applies, and ``inherited_from``
    names that directory ("" is the root). Files under no licence have nulls, as have files
    without a path. Equal matches go to the later licence name. Repeated rows come back as
    often; an empty table gives an empty result; other columns are ignored.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    own = saved(match_notices(files, least_similarity), "file-licenses")
    granted = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
               .groupBy(folder.alias("above")).agg(F.max(F.struct("similarity", "license")).alias("grant")))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
               .groupBy("folder").agg(F.max_by(F.struct("above", "grant"), F.length("above")).alias("from")))
    return (files.select("path", folder.alias("folder")).join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("license", "from.grant.license").alias("license"),
                    F.coalesce("similarity", "from.grant.similarity").alias("similarity"),
                    F.when(F.col("license").isNull(), F.col("from.above")).alias("inherited_from")))
