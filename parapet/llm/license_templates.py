"""Templates for common license texts and license notices, identified by SPDX id.

MIT, ISC, BSD and the Unlicense are included in full. Apache, GNU, MPL and Creative Commons have notices only.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. A match must align all ``required`` words, which distinguish it from similar licenses.

    ``max_gap`` limits the number of words between two aligned words, which is useful for phrases of common words.
    ``opening`` is a prefix of ``text`` sufficient to identify the license. Coverage is still measured on the full text.
    """

    license: str
    category: str
    text: str
    required: str = ""
    max_gap: int | None = None
    opening: str = ""


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# The remainder of each license text, following the openings above.
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_UNLICENSE_BODY = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please refer to https://unlicense.org/"""

# (SPDX id, variant, version) for each GNU license.
_GNU_LICENSES = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
# (code, name, category) for each Creative Commons license.
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]

TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, f"{_MIT} {_MIT_DISCLAIMER}", opening=_MIT),
    LicenseTemplate(
        "MIT", PERMISSIVE, "Released under the MIT License.", "MIT License"
    ),
    LicenseTemplate("ISC", PERMISSIVE, f"{_ISC} {_ISC_DISCLAIMER}", opening=_ISC),
    LicenseTemplate(
        "BSD-2-Clause", PERMISSIVE, f"{_BSD_2} {_BSD_DISCLAIMER}", opening=_BSD_2
    ),
    LicenseTemplate(
        "BSD-2-Clause", PERMISSIVE, "Released under the BSD 2-Clause License.", "BSD 2"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_3} {_BSD_DISCLAIMER}",
        "endorse",
        opening=_BSD_3,
    ),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, "Released under the BSD 3-Clause License.", "BSD 3"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE, "Apache"),
    LicenseTemplate(
        "Apache-2.0",
        PERMISSIVE,
        "Licensed under the Apache License, Version 2.0.",
        "Apache 2",
    ),
    LicenseTemplate(
        "Unlicense",
        PERMISSIVE,
        f"{_UNLICENSE} {_UNLICENSE_BODY}",
        "unencumbered",
        opening=_UNLICENSE,
    ),
    LicenseTemplate("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL, "Mozilla"),
    LicenseTemplate(
        "MPL-2.0",
        COPYLEFT,
        "Licensed under the Mozilla Public License 2.0.",
        "Mozilla 2",
    ),
    *(
        LicenseTemplate(
            spdx_id,
            COPYLEFT,
            notice.format(variant, version),
            f"GNU {variant} {version}",
        )
        for spdx_id, variant, version in _GNU_LICENSES
        for notice in (_GNU, "Licensed under the GNU {} Public License, version {}.")
    ),
    *(
        LicenseTemplate(
            f"CC-{code}-{version}", category, notice, f"{required} {version}"
        )
        for code, name, category in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for notice, required in (
            (f"Licensed under CC {code} {version}.", f"CC {code}"),
            (
                f"Licensed under a Creative Commons {name} {version} License.",
                f"Commons {name}",
            ),
        )
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        RESTRICTED,
        "All rights reserved.",
        "reserved",
        max_gap=6,
    ),
)
