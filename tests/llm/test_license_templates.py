"""Near relatives among licences are told apart by their best match."""

from __future__ import annotations

import pytest

from fleetline.llm.license_templates import TEMPLATES
from fleetline.llm.licenses import TemplateIndex

GNU = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
HOPE = " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."

NOTICES = [
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", (GNU + HOPE).format("program", "General Public License", "2")),
    ("LGPL-2.1", (GNU + HOPE).format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", (GNU + HOPE).format("program", "Lesser General Public License", "3")),
    ("AGPL-3.0", (GNU + HOPE).format("program", "Affero General Public License", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc., 51 Franklin Street"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BUSL-1.1", "Licensed under the Business Source License, Version 1.1"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
]


@pytest.mark.parametrize("license, notice", NOTICES)
def test_each_notice_gets_its_own_identifier(license, notice):
    found = TemplateIndex(TEMPLATES, 0.8).scan(f"Copyright 2020 A. Person\n{notice}\nimport os")
    assert max(found, key=lambda f: f["score"])["license"] == license
