"""Wordings of common licenses and license notices, by SPDX name."""

import re

_PERMISSIVE = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""),
    ("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
)

# The BSD licenses begin alike; what follows the second condition tells them apart.
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_AUTHOR = """3. The name of the author may not be used to endorse or promote products derived from this software without
specific prior written permission."""
_BSD = (
    ("BSD-2-Clause", _BSD_START + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-2-Clause", _BSD_START + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR AND CONTRIBUTORS"),
    ("BSD-2-Clause", _BSD_START + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR AS IS AND ANY EXPRESS"),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES),
    ("BSD-3-Clause", _BSD_START + _BSD_AUTHOR),
    ("BSD-4-Clause", _BSD_START + _BSD_ADVERTISING),
)

# SPDX name, full name, abbreviation, version and the date in the title.
_GNU = (
    ("GPL-2.0", "General Public License", "GPL", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "GPL", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "LGPL", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "LGPL", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "AGPL", "3", "19 November 2007"),
)


def _gnu_texts(name: str, title: str, short: str, version: str, date: str):
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {title}"
    yield name, f"""This program is free software: {terms} as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""
    yield name, f"{terms} as published by the Free Software Foundation, version {version}"
    yield name, f"{terms} version {version} as published by the Free Software Foundation"
    yield name, f"This work is licensed under the GNU {title}, version {version}."
    yield name, f"GNU {title} Version {version}, {date}"
    for number in {version, version if "." in version else f"{version}.0"}:
        for form in (f"version {number}", f"v{number}", number):
            yield name, f"under the GNU {title} {form}"
            yield name, f"under the terms of the GNU {title} {form}"
            yield name, f"under the {short} {form}"
            yield name, f"licensed under {short} {form}"
        yield name, f"under the {short}v{number}"
        yield name, f"licensed under {short}v{number}"


# Names by which short notices call a license.
_NAMES = (
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Unlicense", "The Unlicense"), ("0BSD", "Zero-Clause BSD License"),
    ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"), ("BSD-3-Clause", "New BSD License"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-1.1", "Mozilla Public License, Version 1.1"),
)
_TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"), ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-2.0", "Mozilla Public License, version 2.0 1. Definitions"),
    ("BSD-2-Clause", "BSD 2-Clause License Copyright"), ("BSD-3-Clause", "BSD 3-Clause License Copyright"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
)


def _creative_commons_texts(code: str, title: str, version: str):
    name = f"CC-{code}-{version}"
    yield name, f"Licensed under CC {code} {version}."
    yield name, f"under CC {code} {version}"
    yield name, f"under the CC {code} {version}"
    yield name, f"under a CC {code} {version}"
    yield name, f"Creative Commons {title} {version}"
    yield name, f"Creative Commons {title} License {version}"


#: Several wordings may stand for one license.
LICENSE_TEXTS = (
    *_PERMISSIVE, *_BSD, *_TITLES,
    *((name, re.sub(r"\b\d\. ", "", text)) for name, text in _BSD),  # with bullets for numbers
    *((name, start + text) for name, text in _NAMES
      for start in ("Released under the ", "Licensed under the ", "under the ", "under the terms of the ")),
    *(text for license in _GNU for text in _gnu_texts(*license)),
    *(text for license in _CREATIVE_COMMONS for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for text in _creative_commons_texts(*license, version)),
)
