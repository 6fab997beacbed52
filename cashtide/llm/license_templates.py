"""Names and standard notice text for common licenses, keyed by SPDX identifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common names for each license and excerpts from its published notice.
PHRASES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "New BSD License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal", "under CC0 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v. 2.0"),
    "ISC": (
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "MIT": (
        "the MIT License",
        "under MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "Zlib": (
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original",
    ),
    "LicenseRef-BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    RIGHTS_RESERVED: ("All rights reserved",),
}

# GNU and Creative Commons license families and their versions.
GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
    "GFDL": ("GNU Free Documentation License", ("1.2", "1.3")),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def get_standard_phrases() -> list[tuple[str, str]]:
    """Return a (license ID, phrase) pair for every built-in phrase."""
    phrases = dict(PHRASES)
    for family, (name, versions) in GNU_LICENSES.items():
        for version in versions:
            phrases[f"{family}-{float(version)}"] = (
                f"{name}, version {version}",
                f"{name} v{version}",
                f"{name} as published by the Free Software Foundation, either version {version} of the License",
            )
    for code in CREATIVE_COMMONS_LICENSES:
        terms = "-".join(CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for version in CREATIVE_COMMONS_VERSIONS:
            phrases[f"CC-{code}-{version}"] = (
                f"CC {code} {version}",
                f"Creative Commons {terms} {version}",
            )
    spdx_tags = [
        (name, f"SPDX-License-Identifier: {name}")
        for name in phrases
        if not name.startswith("LicenseRef")
    ]
    return [
        (name, phrase)
        for name, license_phrases in phrases.items()
        for phrase in license_phrases
    ] + spdx_tags


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the standard phrases as a DataFrame with ``license`` and ``text`` columns."""
    licenses, texts = zip(*get_standard_phrases())
    return spark.createDataFrame(pa.table({"license": licenses, "text": texts}))
