"""Licence texts and the notices by which files name a licence, by SPDX identifier."""

from fleetline.llm.license_sections import SECTIONS

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_GNU_NOTICE = """This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {thing} is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_MPL_1_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software
distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. See
the License for the specific language governing rights and limitations under the License."""

_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization. 4. """ + _BSD_NAMES.removeprefix("3. ")

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law."""

_CC0_NOTICE = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this
software to the public domain worldwide. This software is distributed without any warranty."""

_CC0_WAIVER = "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"

_CC0_PURPOSE = """CC0 1.0 Universal Statement of Purpose The laws of most jurisdictions throughout the world automatically confer exclusive
Copyright and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original
work of authorship and/or a database (each, a "Work")."""

_BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is
furnished to do so, all subject to the following: The copyright notices in the Software and this entire statement, including
the above license grant, this restriction and the following disclaimer, must be included in all copies of the Software, in
whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of
machine-executable object code generated by a source language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE,
TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY
DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: 1. The
origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required. 2. Altered
source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice
may not be removed or altered from any source distribution."""

_EPL_NOTICE = """This program and the accompanying materials are made available under the terms of the Eclipse Public License {} which is
available at"""

_GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version {} or any later version published by the Free Software Foundation"""

_GPL, _LGPL, _AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"

#: Identifier, name, version, and the date and years under the title of the full text.
_GNU = [
    ("GPL-1.0", _GPL, "1", "February 1989", "1989"),
    ("GPL-2.0", _GPL, "2", "June 1991", "1989, 1991"),
    ("GPL-3.0", _GPL, "3", "29 June 2007", "2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991", "1991"),
    ("LGPL-2.1", _LGPL, "2.1", "February 1999", "1991, 1999"),
    ("LGPL-3.0", _LGPL, "3", "29 June 2007", "2007"),
    ("AGPL-3.0", _AGPL, "3", "19 November 2007", "2007"),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_CREATIVE_COMMONS_SCOPES = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Licences that files name in one line.
_NAMED = [
    ("Apache-1.0", "Apache License, Version 1.0"),
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BUSL-1.1", "Business Source License, Version 1.1"),
    ("OFL-1.1", "SIL Open Font License, Version 1.1"),
    ("EUPL-1.2", "European Union Public Licence, Version 1.2"),
    ("Artistic-2.0", "Artistic License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
]

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-1.1", _MPL_1_NOTICE),
    ("MPL-2.0", _MPL_NOTICE),
    ("BSD-4-Clause", _BSD_TERMS + _BSD_ADVERTISING + _BSD_DISCLAIMER),
    ("MIT-0", _MIT.replace(_MIT[_MIT.index(", subject to") : _MIT.index("THE SOFTWARE IS")], ". ")),
    ("0BSD", _ISC.replace(_ISC[_ISC.index(", provided") : _ISC.index("THE SOFTWARE IS")], ". ")),
    ("Unlicense", _UNLICENSE),
    ("CC0-1.0", _CC0_NOTICE),
    ("CC0-1.0", _CC0_WAIVER),
    ("CC0-1.0", _CC0_PURPOSE),
    ("BSL-1.0", _BOOST),
    ("Zlib", _ZLIB),
    *[(f"EPL-{v}", _EPL_NOTICE.format(v)) for v in ("1.0", "2.0")],
    *[(f"GFDL-{v}", _GFDL_NOTICE.format(v)) for v in ("1.1", "1.2", "1.3")],
    *[(key, _GNU_NOTICE.format(thing=thing, name=name, version=v)) for key, name, v, _, _ in _GNU for thing in ("program", "library", "file")],
    *[(key, f"GNU {name} Version {v}, {date} Copyright (C) {years} Free Software Foundation, Inc.") for key, name, v, date, years in _GNU],
    *[(key, f"This work is licensed under the GNU {name}, version {v}") for key, name, v, _, _ in _GNU],
    ("GPL-1.0-or-later", f"This work is licensed under the GNU {_GPL}"),
    ("LGPL-2.0-or-later", f"This work is licensed under the GNU {_LGPL}"),
    *[(key, f"Licensed under the {name}") for key, name in _NAMED],
    *[(f"CC-{kind}-{v}", f"Licensed under CC {kind} {v}") for kind in _CREATIVE_COMMONS for v in _CREATIVE_COMMONS_SCOPES],
    *[
        (f"CC-{kind}-{v}", f"This work is licensed under a Creative Commons {name} {v} {scope} License")
        for kind, name in _CREATIVE_COMMONS.items()
        for v, scope in _CREATIVE_COMMONS_SCOPES.items()
    ],
    *SECTIONS,
    ("LicenseRef-all-rights-reserved", "All rights reserved"),
]
