"""Texts of common licences and of the notices that stand for them.

TEXTS: short licence texts without their title and copyright lines. The long ones are the files of full_licences,
named by licence, as they were published. NOTICES: one-line statements that put a work under a licence. Ids are those of
the SPDX licence list; a GNU licence's text doesn't say whether later versions may be chosen, so it counts as "only".
"""

from __future__ import annotations

import re
from importlib.resources import files

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE."
)
_AUTHOR_DISCLAIMS = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE "
    "OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: (id, usual title, text)
TEXTS = (
    (
        "MIT",
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. " + _AS_IS,
    ),
    (
        "ISC",
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies. "
        + _AUTHOR_DISCLAIMS,
    ),
    (
        "0BSD",
        "BSD Zero Clause License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted. " + _AUTHOR_DISCLAIMS,
    ),
    ("BSD-2-Clause", "BSD 2-Clause License", _BSD_START + _BSD_END),
    ("BSD-3-Clause", "BSD 3-Clause License", _BSD_START + _BSD_THIRD + _BSD_END),
    (
        "Zlib",
        "zlib License",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
        "software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject "
        "to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim "
        "that you wrote the original software. If you use this software in a product, an acknowledgment in the product "
        "documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as "
        "such, and must not be misrepresented as being the original software. 3. This notice may not be removed or "
        "altered from any source distribution.",
    ),
)

#: Further titles in use.
TITLES = {
    "MIT": ("The MIT License (MIT)", "MIT License (MIT)", "MIT", "The MIT License (Expat)", "Expat License"),
    "ISC": ("ISC License (ISC)", "The ISC License (ISC)", "ISC"),
    "0BSD": ("Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)", "Free Public License 1.0.0"),
    "BSD-2-Clause": ("The 2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License', "BSD License"),
    "BSD-3-Clause": (
        "The 3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License",
        'BSD 3-Clause "New" or "Revised" License', "BSD License",
    ),
    "Zlib": ("The zlib/libpng License", "zlib/libpng License", "zlib"),
}

_FSF_ADDRESS = r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA"
_FSF_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
    "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)


def _forms(text: str) -> set[str]:
    """The forms in which a full licence text is passed on: with each address that its publisher has had, with and without
    its first line, the advice on how to apply it, and the copyright line to fill in there."""
    forms = {text, *(re.sub(_FSF_ADDRESS, address, text) for address in _FSF_ADDRESSES)}
    forms |= {re.sub(r"(?m)^[ \t]*Copyright [\[{<]yyyy.*$", "", form) for form in forms}
    forms |= {form[: end.end()] for form in forms if (end := re.search("END OF TERMS AND CONDITIONS", form))}
    forms |= {form.removesuffix("END OF TERMS AND CONDITIONS") for form in forms}
    return forms | {form.strip().partition("\n")[2] for form in forms}


def licence_entries() -> list[tuple[str, str]]:
    """(id, text) of every known licence text, in each of its usual forms."""
    short = [
        (name, f"{head}{text}")
        for name, title, text in TEXTS
        for head in ("", *(f"{t}\n" for t in (title, f"The {title}", *TITLES[name])))
    ]
    full = sorted((f for f in files("ratescope.llm").joinpath("full_licences").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return short + [(f.name.removesuffix(".txt"), form) for f in full for form in sorted(_forms(f.read_text("utf-8")))]


#: (id, statement)
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)

#: Spellings that count as the same, the first read as the second.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("sub license", "sublicense"),
    ("sub licence", "sublicense"),
    ("copyright owner", "copyright holder"),
    ("copyright owners", "copyright holders"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("non infringement", "noninfringement"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("per cent", "percent"),
    ("https", "http"),
)
