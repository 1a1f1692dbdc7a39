"""Notice and header templates for common licences, keyed by SPDX identifier."""

from __future__ import annotations

PROPRIETARY = "LicenseRef-All-Rights-Reserved"
UNRECOGNISED = "NOASSERTION"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at. Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""


def _build_notices(*names: str) -> list[str]:
    """Build the common one-line notices for each licence name."""
    prefixes = (
        "",
        "Licensed under ",
        "Released under the ",
        "This work is licensed under the ",
    )
    return [prefix + name for name in names for prefix in prefixes]


def _build_gnu_notices(variant: str, version: str) -> list[str]:
    name = f"GNU {variant} Public License"
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return [*_build_notices(f"{name}, version {version}"), header]


def _build_creative_commons_notices(code: str, terms: str) -> list[str]:
    return _build_notices(
        f"CC {code} 4.0", f"Creative Commons {terms} 4.0 International License"
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _build_gnu_notices("Affero General", "3"),
    "Apache-2.0": [*_build_notices("Apache License, Version 2.0"), _APACHE],
    "BSD-2-Clause": [*_build_notices("BSD 2-Clause License"), _BSD],
    "BSD-3-Clause": [
        *_build_notices("BSD 3-Clause License"),
        f"{_BSD} {_BSD_ENDORSEMENT}",
    ],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _build_notices("CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": _build_gnu_notices("General", "2"),
    "GPL-3.0": _build_gnu_notices("General", "3"),
    "ISC": [*_build_notices("ISC License"), _ISC],
    "LGPL-2.1": _build_gnu_notices("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_notices("Lesser General", "3"),
    "MIT": [*_build_notices("MIT License"), _MIT],
    "MPL-2.0": [*_build_notices("Mozilla Public License Version 2.0"), _MOZILLA],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# (licence identifier, template text) pairs.
TEMPLATES = (
    *((name, text) for name, texts in _LICENSE_TEXTS.items() for text in texts),
    *((name, f"SPDX-License-Identifier: {name}") for name in _LICENSE_TEXTS),
    (PROPRIETARY, "All rights reserved."),
    (PROPRIETARY, "Copyright (c). All rights reserved."),
)
