"""Default license scan templates: full texts, standard headers and one-line notices."""

from importlib.resources import files
from typing import NamedTuple

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """Reference text for a license. Notices also set ``name``: two or more words that must all appear in a match."""

    license: str
    text: str
    name: str = ""


# Marks the end of the license terms. The appendix after it explains how to apply the license and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Common phrasings of a license notice.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# Maps SPDX identifiers to the license names used in notices.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
}

# Maps Creative Commons abbreviations to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common software and Creative Commons licenses (by SPDX id) and ``All-Rights-Reserved``."""
    names_by_id = _LICENSE_NAMES | {
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"a Creative Commons {full_name} {version} {scope} License",
        )
        for code, full_name in _CREATIVE_COMMONS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }
    paths = sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda path: path.name
    )
    terms = {
        path.name.removesuffix(".txt"): path.read_text("utf-8").partition(
            _END_OF_TERMS
        )[0]
        for path in paths
    }
    spdx_tags = {
        f"SPDX-License-Identifier: {spdx_id}{suffix}": spdx_id
        for spdx_id in names_by_id
        for suffix in (("", "-only", "-or-later") if "GPL" in spdx_id else ("",))
    }
    return [
        *(
            LicenseTemplate(stem.removesuffix(".header"), text)
            for stem, text in terms.items()
        ),
        *(
            LicenseTemplate(spdx_id, notice.format(name), name)
            for spdx_id in names_by_id
            for name in names_by_id[spdx_id]
            for notice in _NOTICE_FORMATS
        ),
        *(LicenseTemplate(spdx_id, tag, tag) for tag, spdx_id in spdx_tags.items()),
        LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]
