"""Texts of common licence notices, by SPDX identifier and form.

Full texts of the longer licences lie in ``license_files``. Versions and relatives of a licence
each have their own text, so that the words in which they differ decide between them.
"""

from __future__ import annotations

import pkgutil
import re

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """

BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder. """

BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the
{name} along with this {work}. If not,"""

#: Name, version and what the header calls the work.
GNU = {
    "GPL-1.0": ("GNU General Public License", "1", "program"),
    "GPL-2.0": ("GNU General Public License", "2", "program"),
    "GPL-3.0": ("GNU General Public License", "3", "program"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "library"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "library"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "program"),
}

#: The section in which the Affero licence differs from GPL-3.0 by more than its name.
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of
this License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely
through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source of
your version by providing access to the Corresponding Source from a network server at no charge, through some standard or
customary means of facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any
work covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work
licensed under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. The
terms of this License will continue to apply to the part which is the covered work, but the work with which it is combined
will remain governed by version 3 of the GNU General Public License. """


def full_text(name: str) -> str:
    """A licence from its file, without the appendix that shows its header."""
    text = pkgutil.get_data(__package__, f"license_files/{name}.txt").decode()
    return re.split(r"END OF TERMS AND CONDITIONS|\n\s*EXHIBIT A -", text, maxsplit=1, flags=re.I)[0]


def affero_text() -> str:
    """The terms of AGPL-3.0, made from those of GPL-3.0."""
    terms = " ".join(full_text("GPL-3.0").partition("TERMS AND CONDITIONS")[2].split())
    before, _, rest = terms.partition("13. Use with the GNU Affero General Public License.")
    after = rest[rest.index("14. Revised Versions"):]
    own = [part.replace("GNU General Public License", "GNU Affero General Public License") for part in (before, after)]
    return own[0] + AFFERO_SECTION + own[1]


LICENSE_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_WARRANTY,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY,
    "BSD-4-Clause": BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES.replace("3", "4") + BSD_WARRANTY,
    **{name: full_text(name) for name in ("Apache-2.0", "MPL-1.1", "MPL-2.0", *GNU) if name != "AGPL-3.0"},
    "AGPL-3.0": affero_text(),
    "Apache-2.0 header": APACHE_HEADER,
    "MPL-2.0 header": MPL_HEADER,
    **{f"{key} header": GNU_HEADER.format(name=name, version=version, work=work) for key, (name, version, work) in GNU.items()},
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    **{f"{key} notice": f"This work is licensed under the {name}, version {version}." for key, (name, version, _) in GNU.items()},
    "BSD-3-Clause notice": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    **{f"CC-{kind}-4.0 notice": f"Licensed under CC {kind} 4.0." for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}
