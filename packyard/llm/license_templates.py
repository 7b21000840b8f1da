"""Text templates for common licences: notices, SPDX tags, file headers and short full texts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One text variant of a `license`. A match must include all the words in `required`."""

    license: str
    text: str
    required: str = ""


# The published texts of these licences, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE_TEMPLATES = (
    "Licensed under the GNU {kind} General Public License, version {version}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU {kind} General Public License as published by the Free Software Foundation, either
    version {version} of the License, or (at your option) any later version.""",
)
_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICES = (
    Template("MIT", "Released under the MIT License.", "under MIT"),
    Template("MIT", _MIT),
    Template("ISC", "Released under the ISC License.", "under ISC"),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", "Released under the BSD 2-Clause License.", "BSD 2"),
    Template("BSD-2-Clause", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "Released under the BSD 3-Clause License.", "BSD 3"),
    Template("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template("Apache-2.0", _APACHE_HEADER, "Apache 2"),
    Template(
        "MPL-2.0",
        "Licensed under the Mozilla Public License, Version 2.0.",
        "Mozilla 2",
    ),
    Template("MPL-2.0", _MPL_HEADER, "Mozilla 2"),
    *(
        Template(
            spdx_id,
            notice_template.format(kind=kind, version=version),
            f"GNU {kind} {version}",
        )
        for spdx_id, (kind, version) in _GNU_LICENSES.items()
        for notice_template in _GNU_NOTICE_TEMPLATES
    ),
    *(
        Template(
            f"CC-{code}-{version}",
            f"Licensed under {name} {version}.",
            f"{name} {version}",
        )
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {code}", f"Creative Commons {terms}")
    ),
    Template("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("All-Rights-Reserved", "All rights reserved."),
)

# SPDX tags are so short that every word is required. All-Rights-Reserved has no SPDX identifier.
_SPDX_TAGS = tuple(
    Template(
        spdx_id,
        f"SPDX-License-Identifier: {spdx_id}",
        f"SPDX License Identifier {spdx_id}",
    )
    for spdx_id in sorted(
        {notice.license for notice in _NOTICES} - {"All-Rights-Reserved"}
    )
)

COMMON_TEMPLATES = _NOTICES + _SPDX_TAGS
