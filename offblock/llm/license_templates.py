"""Text templates for common licences and licence notices, labelled with SPDX identifiers where available."""

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


# Words that negate a notice or change its licence. A match is rejected if it differs in one of these or in a number.
DECISIVE_WORDS = frozenset(
    "advertising affero agpl apache bsd cc0 endorse gnu gpl isc lesser lgpl library mit mozilla mpl nc nd never no "
    "noderivatives noncommercial not sa sharealike some unlicense".split()
)

# Grant clauses of licences that are usually quoted in full.
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License."
)
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU_HEADER = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
    "Foundation, either version {version} of the License"
)

# Identifier, name and version of the GNU licences.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Short and long names of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_BASE_TEMPLATES = (
    Template("MIT", _MIT),
    Template("MIT", "under the MIT License"),
    Template("ISC", _ISC),
    Template("ISC", "under the ISC License"),
    Template("BSD-2-Clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    Template("BSD-2-Clause", "under the BSD 2-Clause License"),
    Template("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", "under the BSD 3-Clause License"),
    Template("Apache-2.0", _APACHE),
    Template("Apache-2.0", "under the Apache License, Version 2.0"),
    Template("MPL-2.0", _MOZILLA),
    Template("MPL-2.0", "under the Mozilla Public License, Version 2.0"),
    Template("Unlicense", _UNLICENSE),
    Template("CC0-1.0", "under CC0 1.0 Universal"),
    *(
        Template(spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, name, version in _GNU
    ),
    *(
        Template(spdx, f"under the {name}, version {version}")
        for spdx, name, version in _GNU
    ),
    *(
        Template(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0")
        for short, _ in _CREATIVE_COMMONS
    ),
    *(
        Template(f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International")
        for short, long in _CREATIVE_COMMONS
    ),
)

TEMPLATES = (
    *_BASE_TEMPLATES,
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_BASE_TEMPLATES)
    ),
    Template("all-rights-reserved", "All rights reserved."),
)
