"""Name and standard notice templates for common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license name or notice, and the `label` assigned to text that matches it.

    A matching span must contain at least the fraction `min_coverage` of the template's words, in order, plus the
    `key_phrase` that distinguishes this license from similar ones. The default coverage of 1 requires the words to
    be consecutive.
    """

    label: str
    text: str
    min_coverage: float = 1.0
    key_phrase: str = ""


CORE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

_NOTICE_COVERAGE = 0.7

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

NOTICES = (
    Template(
        "agpl", _GNU.format("GNU Affero General"), _NOTICE_COVERAGE, key_phrase="Affero"
    ),
    Template("apache", _APACHE, _NOTICE_COVERAGE, key_phrase="Apache"),
    Template("bsd", _BSD, _NOTICE_COVERAGE),
    Template(
        "gpl", _GNU.format("GNU General"), _NOTICE_COVERAGE, key_phrase="GNU General"
    ),
    Template("isc", _ISC, _NOTICE_COVERAGE),
    Template(
        "lgpl", _GNU.format("GNU Lesser General"), _NOTICE_COVERAGE, key_phrase="Lesser"
    ),
    Template("mit", _MIT, _NOTICE_COVERAGE),
    Template("mpl", _MPL, _NOTICE_COVERAGE, key_phrase="Mozilla"),
    Template("unlicense", _UNLICENSE, _NOTICE_COVERAGE),
)

TEMPLATES = (*CORE_NAMES, *OTHER_NAMES, *NOTICES)
