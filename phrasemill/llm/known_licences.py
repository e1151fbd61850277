"""Built-in licence texts and notices, keyed by SPDX identifier."""

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    url_decode,
)

# Published texts of short licences, without their copyright lines.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

LICENCE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": MIT,
}

# Creative Commons licence conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = (
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
)

# Aliases used for each licence in titles and notices.
LICENCE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (),
    **{
        f"CC-{abbreviation}-4.0": (
            f"Creative Commons {full_name} 4.0",
            f"Creative Commons {full_name} 4.0 International License",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    },
    **{
        f"{abbreviation}-{version}.0-only": (
            f"{abbreviation}-{version}.0",
            f"{abbreviation}v{version}",
            f"GNU {variant} General Public License, version {version}",
            f"GNU {variant} General Public License v{version}.0",
        )
        for abbreviation, variant, version in _GNU
    },
}

# Notices follow the template "<subject> <verb> under <article> <name>".
_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
    "Content is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the", "the terms of the")


def known_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for the full texts (titled and untitled) and thousands of one-line notices."""
    rows = list(LICENCE_TEXTS.items())
    for licence, aliases in LICENCE_NAMES.items():
        names = (licence, f"{licence} License", *aliases)
        rows += [
            (licence, " ".join(parts))
            for parts in product(("SPDX-License-Identifier:", "License:"), names)
        ]
        rows += [
            (licence, " ".join(parts))
            for parts in product(_SUBJECTS, _VERBS, ["under"], _ARTICLES, names)
        ]
        if licence in LICENCE_TEXTS:
            rows += [
                (licence, f"{article} {name}\n{LICENCE_TEXTS[licence]}")
                for article, name in product(("", "The"), names)
            ]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=["licence", "text"])
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``licence`` and ``text`` from one file per licence, named ``IDENTIFIER`` or ``IDENTIFIER.txt``.

    This matches the directory layout of the SPDX licence list, which includes the long licences that aren't built in.
    """
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    licence = regexp_replace(file_name, r"\.txt\z", "").alias("licence")
    return spark.read.text(directory, wholetext=True).select(
        licence, make_valid_utf8("value").alias("text")
    )
