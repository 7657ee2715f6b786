"""Public licences and licence notices, by name. Spelling, case and punctuation do not matter.

Long licences are in the folder ``whole_licenses``, as ``name.txt`` or ``name_variant.txt``.
"""

from importlib.resources import files

_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ANY_PURPOSE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_AUTHOR_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
_BSD_CLAUSES = ["""Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""", """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""", """Neither the name of the copyright
holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""]
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN
NO EVENT SHALL THE COPYRIGHT {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;
OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def bsd_licenses() -> list[tuple[str, str]]:
    """The BSD licences with two and three clauses, in their usual forms: with a heading or not, numbered or not."""
    return [(f"BSD-{n}-Clause", " ".join([heading, _BSD_START, *(f"{k}. {c}" if numbered else c for k, c in enumerate(_BSD_CLAUSES[:n], 1)),
                                          _BSD_AS_IS.format(holder=holder)]))
            for n, title in ((2, "Simplified"), (3, "New")) for heading in ("", f"BSD {n}-Clause License", f'BSD {n}-Clause "{title}" License', "BSD License")
            for numbered in (True, False) for holder in ("HOLDER", "HOLDERS", "OWNER")]


def long_licenses() -> list[tuple[str, str]]:
    """Licences from their files: the whole text, and the terms without the advice that follows them."""
    found = []
    for file in sorted((files("tideway.llm") / "whole_licenses").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        found += [(name, text), *([(name, terms), (name, terms + end)] if end else [])]
    return found


LICENSES = [
    ("MIT", f"{_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall be "
            f"included in all copies or substantial portions of the Software. {_AS_IS}"),
    ("MIT", f"MIT License {_GRANT}, subject to the following conditions: The above copyright notice and this permission notice "
            f"shall be included in all copies or substantial portions of the Software. {_AS_IS}"),
    ("ISC", f"{_ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies. {_AUTHOR_AS_IS}"),
    ("0BSD", f"{_ANY_PURPOSE}. {_AUTHOR_AS_IS}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *bsd_licenses(),
    *long_licenses(),
]

#: Spellings that count as one, after lower-casing and without punctuation.
EQUIVALENT = [
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("non infringement", "noninfringement"), ("merchantibility", "merchantability"), ("and or", "and"),
]
