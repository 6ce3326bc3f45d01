"""Default templates for the license scan. Matching ignores case and punctuation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_NOTICE_SIMILARITY = 0.8

# Phrases that identify broad license families, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Specific license names, mapped to their labels. They can differ by a single word, so they require an exact match.
LICENSE_NAMES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
}

# The opening sentences of the standard notices, by label. Copies of these are often slightly reworded.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
    "version."
)
NOTICES = {
    "agpl": _GNU_NOTICE.format("Affero"),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice"
    ),
    "gpl": _GNU_NOTICE.format(""),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "lgpl": _GNU_NOTICE.format("Lesser"),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}


def build_template_table(
    spark: SparkSession,
    phrases: Mapping[str, str] = BASE_PHRASES | LICENSE_NAMES,
    notices: Mapping[str, str] = NOTICES,
    min_similarity: float = MIN_NOTICE_SIMILARITY,
) -> DataFrame:
    """Build the templates for `scan_licenses`. Phrases are named by their text, and notices as `<label> notice`."""
    rows = [(phrase, label, phrase, 1.0) for phrase, label in phrases.items()]
    rows += [
        (f"{label} notice", label, text, min_similarity)
        for label, text in notices.items()
    ]
    template_array = (
        F.array(*[F.struct(*map(F.lit, row)) for row in rows]) if rows else F.lit(None)
    )
    typed_array = template_array.cast(
        "array<struct<name: string, label: string, text: string, min_similarity: double>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))
