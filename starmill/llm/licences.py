"""Find licence notices in texts.

A text is normalised to lower-case words and compared with the templates by the
Dice coefficient of word pairs: twice the shared pairs over the sum of both
sizes.  Compared are all windows of the text that begin and end with a pair of
the template, whether they lie within a line or run across line breaks.  A
coefficient can only reach a bound if enough pairs are shared within a short
enough window, so most texts drop out before any window is compared.  Of
windows that overlap, the one with the most in common counts.

An SPDX line names its licence itself.

Everything is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

# The grants of full licence texts and the usual file headers.
GRANTS = [
    ("Apache-2.0", _APACHE), ("BSD-2-Clause", _BSD_2), ("BSD-3-Clause", _BSD_3),
    ("GPL-2.0", _GPL.format(2)), ("GPL-3.0", _GPL.format(3)), ("MIT", _MIT),
]
# Common notices, by the licences' short names.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
LEAST_DICE = 0.8


_SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([A-Za-z0-9][A-Za-z0-9.+-]*)"


def _pairs(text: Column) -> Column:
    """(line, pair) of all neighbouring words of a text, in order; a pair's line is that of its first word."""
    lines = F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "\n")
    words = F.flatten(
        F.transform(lines, lambda line, k: F.transform(F.filter(F.split(line, " "), lambda w: w != ""), lambda w: F.struct(k.alias("line"), w.alias("word"))))
    )
    return F.transform(
        F.arrays_zip(words.alias("a"), F.slice(words, 2, 1_000_000_000).alias("b")),
        lambda two: F.struct(two["a"]["line"].alias("line"), F.concat(two["a"]["word"], F.lit(" "), two["b"]["word"]).alias("pair")),
    )


# For each hit from which enough others are near, the most similar window that begins there.
# A window ranks by its shared pairs less the others, so a long text beats a part of it that is a template too.
_WINDOWS = """transform(
  filter(sequence(1, size(hits) - needed + 1), i -> hits[i + needed - 2].pos - hits[i - 1].pos < longest),
  i -> aggregate(
    filter(slice(hits, i, longest), h -> h.pos - hits[i - 1].pos < longest),
    named_struct('seen', cast(array() as array<string>), 'n', 0, 'dice', 0D, 'end', 0),
    (best, h) -> transform(array(array_union(best.seen, array(h.pair))), seen -> transform(
      array(2D * size(seen) / (known_size + h.pos - hits[i - 1].pos + 1 - (best.n + 1) + size(seen))),
      dice -> named_struct('seen', seen, 'n', best.n + 1, 'dice', greatest(dice, best.dice), 'end', if(dice > best.dice, h.pos, best.end))
    )[0])[0],
    best -> named_struct('order', -known_size * (3 * best.dice - 2), 'begin', hits[i - 1].pos, 'licence', licence, 'end', best.end, 'line', hits[i - 1].line, 'dice', best.dice)
  ))"""
# The best windows first, each unless it overlaps one taken before.
_APART = """aggregate(array_sort(flatten(collect_list(windows))), cast(array() as array<struct<order: double, begin: int, licence: string, end: int, line: int, dice: double>>),
  (taken, w) -> if(exists(taken, t -> t.begin <= w.end + 1 and w.begin <= t.end + 1), taken, concat(taken, array(w))))"""


def licence_notices(
    rows: DataFrame, id_column: str, text: Column, templates: dict[str, str] | None = None, least: float = LEAST_DICE
) -> DataFrame:
    """(id, line, licence, dice) of each licence that a line's notices name.

    ``line`` is where a notice begins and counts from 0.  The template with
    the most in common is named, of equal ones the first by name.  Without ``templates``
    these are NOTICES and GRANTS.  Null and empty texts have no notices, and
    templates need two words or more.  Ids are unique and not null.
    """
    given = [*NOTICES.items(), *GRANTS] if templates is None else list(templates.items())
    known = rows.sparkSession.createDataFrame([(k, *one) for k, one in enumerate(given)], "template int, licence string, notice string")
    known = known.withColumn("pairs", F.array_distinct(F.transform(_pairs(F.col("notice")), lambda p: p["pair"])).alias("pairs"))
    known = known.withColumn("pairs", F.filter("pairs", lambda p: p.isNotNull()))
    known = known.select("template", "licence", F.size("pairs").alias("known_size"), F.explode("pairs").alias("pair"))
    texts = rows.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    pairs = texts.select("id", F.posexplode(_pairs(F.col("text"))).alias("pos", "at")).select("id", "pos", "at.line", "at.pair")
    # The small allowances are for rounding.
    hits = (
        pairs.join(F.broadcast(known), "pair")
        .groupBy("id", "template", "licence", "known_size")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "line", "pair"))).alias("hits"))
        .withColumn("needed", F.ceil(F.col("known_size") * least / (2 - least) - 1e-9).cast("int"))
        .withColumn("longest", F.floor(F.col("known_size") * (2 - least) / least + 1e-9).cast("int"))
        .where("size(hits) >= needed")
    )
    windows = hits.select("id", F.filter(F.expr(_WINDOWS), lambda w: w["dice"] >= least).alias("windows")).where("size(windows) > 0")
    apart = windows.groupBy("id").agg(F.expr(_APART).alias("windows")).select("id", F.explode("windows").alias("w"))
    found = apart.select("id", "w.line", "w.licence", "w.dice")
    if templates is None:
        lines = texts.where(F.col("text").rlike(_SPDX)).select("id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        named = lines.select("id", "line", F.explode(F.regexp_extract_all("content", F.lit(_SPDX), F.lit(1))).alias("licence"), F.lit(1.0).alias("dice"))
        found = found.unionByName(named)
    return found.groupBy("id", "line", "licence").agg(F.max("dice").alias("dice"))
