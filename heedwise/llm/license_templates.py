"""Templates for the license scanner: public license texts, their standard headers, and short notices."""

import re
from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A license's SPDX identifier and one variant of its text."""

    license: str
    text: str


# Published license texts and standard headers, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This
program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# Names and versions of the license families.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_LICENSE_ALIASES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "LGPL-2.0": ("GNU Library General Public License 2.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "CC0-1.0": ("CC0 1.0",),
    "Unlicense": ("Unlicense",),
}

# The appendix after the license terms only explains how to apply them and is often omitted.
_APPENDIX = re.compile(
    r"^ *(?:END OF TERMS AND CONDITIONS|ADDENDUM: |EXHIBIT A -)",
    re.MULTILINE | re.IGNORECASE,
)

SPDX_TAG = "SPDX-License-Identifier:"

# Fallback that matches the SPDX tags of licenses without a template.
GENERIC_SPDX_TEMPLATE = Template("NOASSERTION", SPDX_TAG)


def load_full_licenses() -> list[Template]:
    """Load the full license texts from the ``licenses`` directory, stripping any appendix."""
    files = sorted(
        resources.files(__package__).joinpath("licenses").iterdir(),
        key=lambda file: file.name,
    )
    return [
        Template(
            file.name.removesuffix(".txt"), _APPENDIX.split(file.read_text("utf-8"))[0]
        )
        for file in files
    ]


def build_standard_templates() -> list[Template]:
    """Build templates for short licenses, standard headers, SPDX tags and "under <name>" notices."""
    templates = [
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD.format(third_clause="")),
        Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
        Template("Apache-2.0", _APACHE),
        Template("MPL-2.0", _MOZILLA),
        Template("Unlicense", _UNLICENSE),
        Template(
            "LGPL-2.0",
            _GNU.format(name="GNU Library General Public License", version="2.0"),
        ),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    aliases_by_id = dict(_LICENSE_ALIASES)
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            templates.append(
                Template(f"{family}-{version}", _GNU.format(name=name, version=version))
            )
            aliases_by_id[f"{family}-{version}"] = (
                f"{name} {version}",
                f"GNU {family} {version}",
                f"{family} {version}",
            )
    for terms in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            aliases_by_id[f"CC-{terms}-{version}"] = (
                f"CC {terms} {version}",
                f"Creative Commons {full_name} {version}",
            )

    for spdx_id, aliases in aliases_by_id.items():
        templates.append(Template(spdx_id, f"{SPDX_TAG} {spdx_id}"))
        templates.extend(Template(spdx_id, f"under {alias}") for alias in aliases)
    return templates
