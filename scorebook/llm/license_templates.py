"""Names and standard notices of common licenses, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_GNU_NOTICE = """
    This program is free software; you can redistribute it and/or modify it under the terms of the
    GNU {} as published by the Free Software Foundation; either version {} of the License, or (at
    your option) any later version.
"""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
"""
_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_MOZILLA_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""

# (SPDX identifier, template text) pairs. A license may have several templates.
TEMPLATES = (
    ("MIT", "MIT License"),
    ("MIT", _MIT_GRANT),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", _APACHE_NOTICE),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT),
    ("ISC", "ISC License"),
    ("ISC", _ISC_GRANT),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", _MOZILLA_NOTICE),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        (spdx, f"GNU {name}, version {version}")
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (spdx, _GNU_NOTICE.format(name, version))
        for spdx, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International License")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
