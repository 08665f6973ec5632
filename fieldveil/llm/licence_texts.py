"""Texts of common licences, the headers that files carry, and the one-line notices that name licences.

Long texts lie in the folder `licences` beside this module.
"""

import re
from importlib import resources

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_REST = """

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_REST = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

TEXTS = {
    "MIT": _PERMISSION,
    "ISC": _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies."
           + _ISC_REST,
    "0BSD": _ISC_GRANT + "." + _ISC_REST,
    "BSD-2-Clause": _BSD_TERMS + _BSD_REST,
    "BSD-3-Clause": _BSD_TERMS + _BSD_NAMES + _BSD_REST,
}

LONG_TEXTS = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0")


def long_texts() -> list[tuple[str, str]]:
    """(license, text) of the long licences: whole, with a filled-in notice, and without the advice on how to apply them."""
    found = []
    for name in LONG_TEXTS:
        text = (resources.files("fieldveil.llm") / "licences" / f"{name}.txt").read_text("utf-8")
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)\s", text)[0]
        filled = text.replace("Copyright [yyyy] [name of copyright owner]", "")
        found += [(name, version) for version in dict.fromkeys((text, filled, terms))]
    return found


_GNU = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{}"
_GNU_NAMES = {"GPL-2.0": ("General Public License", 2), "GPL-3.0": ("General Public License", 3),
              "LGPL-3.0": ("Lesser General Public License", 3), "AGPL-3.0": ("Affero General Public License", 3)}
_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License")'
_MPL = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at {}://mozilla.org/MPL/2.0/.")
#: (license, text) of the first paragraphs of file headers.
HEADERS = [
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + "; you may not use this file except in compliance with the License."),
    ("Apache-2.0", _APACHE + "; you may not use this file except in compliance with the License. You may obtain a copy of the "
                             "License at"),
    *(("MPL-2.0", _MPL.format(scheme)) for scheme in ("http", "https")),
    *((licence, _GNU.format(kind, name, version)) for licence, (name, n) in _GNU_NAMES.items()
      for kind in ("program", "library", "software", "file")
      for version in (f", either version {n} of the License, or (at your option) any later version.", f", version {n}.",
                      f", version {n} of the License.")),
]
#: How such paragraphs begin, in lower case without punctuation.
HEADER_STARTS = ("licensed under the apache license version 2 0 the license", "this source code form is subject",
                 *(f"this {kind} is free software" for kind in ("program", "library", "software", "file")))

#: Names under which notices refer to a licence; "version" may be written before a number or not.
NAMES = {
    "Apache-2.0": ("Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL 2.0"),
    "GPL-2.0": ("GNU General Public License 2", "GNU GPL 2", "GPL 2", "GPL v2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License 3", "GNU GPL 3", "GPL 3", "GPL v3", "GPLv3"),
    "LGPL-3.0": ("GNU Lesser General Public License 3", "LGPL 3", "LGPL v3", "LGPLv3"),
    "AGPL-3.0": ("GNU Affero General Public License 3", "AGPL 3", "AGPL v3", "AGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0"),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"Creative Commons {kind} 4.0", f"Creative Commons {name} 4.0 International License")
       for kind, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                          "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                          "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
OPENINGS = ("", "Licensed under ", "Licensed under a ", "Released under ", "Distributed under ", "Available under ", "SPDX-License-Identifier ")
