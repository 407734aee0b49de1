"""Reference text for licence detection: the public names and standard notices of common licence families."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """Phrases identifying a licence family. `names` match only with one of `GRANT_PHRASES`; `notices` match alone."""

    names: tuple[str, ...]
    versions: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


def _build_gnu_family(
    abbreviation: str, qualifier: str, *versions: str
) -> LicenseFamily:
    name = f"GNU {qualifier}General Public License"
    notices = (
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software"
        " Foundation",
        f"You should have received a copy of the {name} along with this program",
        f"See the {name} for more details",
    )
    versioned_names = (
        f"{abbreviation}{separator}{version[0]}"
        for version in versions
        for separator in ("v", " v", "-")
    )
    return LicenseFamily(
        (name, f"GNU {abbreviation}", *versioned_names), versions, notices
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    names = (
        name
        for code, full_name in variants
        for name in (f"CC {code}", f"Creative Commons {full_name}")
    )
    return LicenseFamily(
        tuple(names), ("2.0", "3.0", "4.0", "4.0 International License")
    )


LICENSE_FAMILIES = {
    "AGPL": _build_gnu_family("AGPL", "Affero ", "3", "3.0"),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        ("2.0",),
        (
            "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        notices=(
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GPL": _build_gnu_family("GPL", "", "2", "3", "3.0"),
    "LGPL": _build_gnu_family("LGPL", "Lesser ", "2.1", "3"),
    "MIT": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License"),
        notices=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        ("1.1", "2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        notices=(
            "All rights reserved",
            "No part of this publication may be reproduced, distributed or transmitted in any form without prior"
            " written permission",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
        notices=(
            "This is free and unencumbered software released into the public domain",
            "This work has been dedicated to the public domain",
        ),
    ),
}

# Common subjects and phrases that introduce a licence name in a grant statement.
SUBJECTS = (
    "",
    "",
    "This work is",
    "This file is",
    "This project is",
    "The code is",
    "Text is",
    "Content is",
)
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under the terms of",
    "available under",
    "published under",
    "subject to the terms of",
    "governed by",
    "License:",
    "SPDX-License-Identifier:",
)

# Synthetic negative examples that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "She renewed her driving license last week",
    "The restaurant is licensed under state law to serve wine",
    "He studied physics at MIT and now works in Boston",
    "The Apache server was restarted after version 2.0 was released",
    "The museum is open to the general public and free of charge",
    "All seats are reserved for members",
    "The prisoner was released under strict conditions",
    "The House of Commons debated the rights of creative workers",
    "The film was distributed under a different title",
    "A gnu is a large antelope of the African plains",
    "Mozilla has published a new version of its browser",
    "This work is the first of three in the series",
    "Please send a copy by email and cc the whole team",
    "The software is available for BSD and other systems",
    "You should have received a copy of the agenda",
    "The domain of this function is the set of public keys",
    "Prices are subject to the terms of the offer",
    "You may not use this entrance without permission",
)
