"""Templates for license detection: standard notices, SPDX tags and the grant clauses of short licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for the license `name`, with keywords that distinguish it from other licenses and versions.

    A match must align all `keywords` (list the rarest first) and, if `any_of` is set, at least one of its
    words. A template with neither is matched on coverage alone.
    """

    name: str
    keywords: str
    text: str
    any_of: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}
General Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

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

# Licenses are named by their SPDX identifiers.
_NOTICE_TEMPLATES = (
    Template("MIT", "", _MIT),
    Template("MIT", "mit license", "MIT License"),
    Template("ISC", "", _ISC),
    Template("ISC", "isc license", "ISC License"),
    Template("BSD-2-Clause", "", _BSD),
    Template("BSD-2-Clause", "bsd 2 clause", "BSD 2-Clause License"),
    Template(
        "BSD-3-Clause", "", f"{_BSD} {_BSD_THIRD_CLAUSE}", any_of="endorse promote"
    ),
    Template("BSD-3-Clause", "bsd 3 clause", "BSD 3-Clause License"),
    Template("Apache-2.0", "apache 2.0", _APACHE),
    Template("Apache-2.0", "apache license 2.0", "Apache License, Version 2.0"),
    Template(
        "MPL-2.0", "mozilla license 2.0", "terms of the Mozilla Public License, v. 2.0"
    ),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    Template("CC0-1.0", "cc0 1.0", "CC0 1.0"),
    Template("All-Rights-Reserved", "reserved rights all", "All rights reserved"),
    *(
        Template(
            name,
            f"{base_keywords} {variant} {version}",
            text.format(kind=variant, version=version),
        )
        for name, (variant, version) in _GNU_LICENSES.items()
        for base_keywords, text in (
            ("gnu", _GNU),
            ("gnu license", "GNU {kind} General Public License, version {version}"),
        )
    ),
    *(
        Template(f"CC-{code}-{version}", f"{title} {version}", f"{title} {version}")
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for title in (f"CC {code}", f"Creative Commons {terms}")
    ),
)

_SPDX_IDS = sorted(
    {notice.name for notice in _NOTICE_TEMPLATES} - {"All-Rights-Reserved"}
)

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(
        Template(name, f"spdx {name}", f"SPDX-License-Identifier: {name}")
        for name in _SPDX_IDS
    ),
)
