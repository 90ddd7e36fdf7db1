"""Templates for common licenses and license notices, paired with their SPDX identifiers.

Related notices differ only by a name or version, so braces mark these as required phrases that a match must contain.
Matching ignores case and punctuation. Long licenses are stored in ``license_texts``, verbatim but without appendices.
"""

from importlib.resources import files

_FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text("utf-8").strip()
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
}

# AGPL-3.0 is GPL-3.0 with a shorter preamble and this clause added to section 13.
_NETWORK_CLAUSE = """
13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must
prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
Corresponding Source from a network server at no charge, through some standard or customary means of facilitating
copying of software. This Corresponding Source shall include the Corresponding Source for any work covered by
version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
"""


def _derive_agpl_text(gpl_text: str) -> str:
    common_text = (
        gpl_text[: gpl_text.index("To protect your rights")]
        + gpl_text[gpl_text.index("The precise terms and conditions") :]
    )
    renamed_text = common_text.replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    redated_text = renamed_text.replace("29 June 2007", "19 November 2007")
    return redated_text.replace(
        "13. Use with the GNU Affero General Public License.", _NETWORK_CLAUSE
    )


_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

# MIT-0 and 0BSD are MIT and ISC without the attribution requirement.
_MIT_0 = (
    _MIT[: _MIT.index(", subject to")] + ".\n" + _MIT[_MIT.index("THE SOFTWARE IS") :]
)
_ZERO_CLAUSE_BSD = (
    _ISC[: _ISC.index(", provided that")]
    + ".\n"
    + _ISC[_ISC.index("THE SOFTWARE IS") :]
)

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_APACHE_HEADER = """
Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2.0}. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_MOZILLA_EXHIBIT = """
If it is not possible or desirable to put the notice in a particular file, then You may include the notice in a
location (such as a LICENSE file in a relevant directory) where a recipient would be likely to look for such a
notice.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {%s} Public License
as published by the Free Software Foundation, either {version %s of} the License, or (at your option) any later
version.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General", "2"),
    "GPL-3.0": ("GNU General", "3"),
    "LGPL-2.0": ("GNU Library General", "2"),
    "LGPL-2.1": ("GNU Lesser General", "2.1"),
    "LGPL-3.0": ("GNU Lesser General", "3"),
    "AGPL-3.0": ("GNU Affero General", "3"),
}

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "under the {MIT License}"),
    ("ISC", _ISC),
    ("ISC", "under the {ISC License}"),
    ("MIT-0", _MIT_0),
    ("0BSD", _ZERO_CLAUSE_BSD),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-2-Clause", "under the {BSD 2-Clause License}"),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "under the {BSD 3-Clause License}"),
    ("Unlicense", _UNLICENSE),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the {Apache} License, Version {2.0}"),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER + _MOZILLA_EXHIBIT),
    *(
        (spdx_id, _GNU_HEADER % name_and_version)
        for spdx_id, name_and_version in _GNU_LICENSES.items()
    ),
    *(
        (
            spdx_id,
            "licensed under the {%s} Public License, {version %s}" % name_and_version,
        )
        for spdx_id, name_and_version in _GNU_LICENSES.items()
    ),
    ("CC0-1.0", "{CC0 1.0} Universal"),
    *(
        (f"CC-{short_name}-{version}", "{%s %s}" % (name, version))
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ),
    ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    *_FULL_TEXTS.items(),
    ("AGPL-3.0", _derive_agpl_text(_FULL_TEXTS["GPL-3.0"])),
)
