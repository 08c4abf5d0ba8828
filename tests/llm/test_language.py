"""Language prediction on held-out rows, gradients against differences, word pieces and licences."""

import os
import random

import numpy as np
import pytest

from postpulse.llm.gru import ByteGRU
from postpulse.llm.language import predict_language, train_language_model
from postpulse.llm.licences import NOTICES, full_texts, scan_licences
from postpulse.llm.wordpiece import PieceCounter, piece_counts, read_pieces


def test_gradients_match_small_differences():
    rng = np.random.default_rng(4)
    model = ByteGRU(3, hidden=4)
    model.weights = {name: value.astype(np.float64) for name, value in model.weights.items()}
    data, labels = rng.integers(97, 110, (9, 7)), rng.integers(0, 3, 7)
    _, grads = model.gradients(data, labels)
    for name, value in model.weights.items():
        for _ in range(8):
            at = tuple(rng.integers(0, n) for n in value.shape)
            if name == "bytes":
                at = (*at[:2], int(data[0, 0]))
            old, found = value[at], []
            for step in (1e-2, -1e-2):
                value[at] = old + step
                found.append(model.gradients(data, labels)[0])
            value[at] = old
            assert grads[name][at] == pytest.approx((found[0] - found[1]) / 2e-2, abs=2e-4)


def made_up(lang, rng):
    parts = {"xa": ["tha", "ing", "wo", "er"], "xb": ["öu", "sch", "ein", "ung"], "xc": ["ció", "ñe", "ado", "lla"]}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(rng.randint(2, 120)))


def test_languages_of_held_out_rows(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(lang, made_up(lang, rng)) for _ in range(200) for lang in ("xa", "xb", "xc")]
    model = train_language_model(spark.createDataFrame([*rows, (None, "x"), ("xa", None)], "lang string, text string"), steps=60)
    assert model[0] == ["xa", "xb", "xc"]
    new = spark.createDataFrame([(lang, made_up(lang, rng)) for lang in ("xa", "xb", "xc") for _ in range(60)], "lang string, text string")
    found = predict_language(new, *model).select("row.lang", "language.lang", "language.score").collect()
    assert sum(a == b for a, b, _ in found) >= 0.95 * len(found)
    assert all(0 <= score <= 1 for _, _, score in found)
    none = spark.createDataFrame([(None,), ("",), ("12 !?\n",), ("½ ² ① Ⅷ",)], "text string")
    assert {tuple(r) for r in predict_language(none, *model).select("language.*").collect()} == {("und", 0.0)}
    assert predict_language(odd_docs, *model).count() == odd_docs.count()
    nothing = train_language_model(no_docs.select("text", "lang"))
    assert {r[0] for r in predict_language(odd_docs, *nothing).select("language.lang").collect()} == {"und"}


def test_rare_languages_are_learned_beside_many_texts_and_copies(spark):
    rng = random.Random(9)
    rows = [("xa", made_up("xa", rng)) for _ in range(1500)] + [("xb", made_up("xb", rng))] * 1500
    rows += [("xb", made_up("xb", rng)) for _ in range(30)] + [("xc", made_up("xc", rng)) for _ in range(3)]
    languages, model = train_language_model(spark.createDataFrame(rows, "lang string, text string"), max_docs=40, steps=60)
    assert languages == ["xa", "xb", "xc"]
    new = spark.createDataFrame([(lang, made_up(lang, rng)) for lang in languages for _ in range(40)], "lang string, text string")
    found = predict_language(new, languages, model).select("row.lang", "language.lang").collect()
    assert sum(a == b for a, b in found) >= 0.9 * len(found)


def greedy(word, starts, inside):
    count, known = 0, starts
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in known), 0)
        if not size:
            return 0
        count, word, known = count + 1, word[size:], inside
    return count


def test_piece_lengths_match_greedy_search():
    rng = random.Random(6)
    for _ in range(60):
        some = lambda: {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 12))}
        starts, inside = some(), some()
        counter = PieceCounter(starts, inside)
        for _ in range(150):
            word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
            assert counter.count(word) == greedy(word, starts, inside)


def test_piece_counts_of_documents(odd_docs, odd_rows, no_docs):
    starts, inside = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for row in odd_rows:
        lengths = [greedy(w.decode(), starts, inside) for w in (row[1] or "").encode().split()]
        want[row[0]] = (len(lengths), sum(max(1, n) for n in lengths), lengths.count(0))
    assert {r[0]: tuple(r[1:]) for r in piece_counts(odd_docs, starts, inside).collect()} == want
    assert piece_counts(no_docs, starts, inside).count() == 0


def test_licences_are_found_and_inherited(spark, no_docs):
    prose = "the was with this work under a sky of words\n" * 3
    files = [
        ("LICENSE", NOTICES["MIT"]),
        ("a/LICENSE.txt", "  " + NOTICES["Apache-2.0"].upper() + "\n" + prose),
        ("a/b/c/one.py", prose),
        ("a/b/c/two.py", prose + "# " + NOTICES["GPL-3.0"]),
        ("a/b/COPYING", prose),
        ("d/three.py", None),
        ("ab/four.py", ""),
        (None, NOTICES["MPL-2.0"]),
        (None, prose),
    ]
    done = scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    found = {r.path: (r.licence, r.licence_from) for r in done if r.path}
    assert found == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/LICENSE.txt": ("Apache-2.0", "a/LICENSE.txt"),
        "a/b/c/one.py": ("Apache-2.0", "a/LICENSE.txt"),
        "a/b/c/two.py": ("GPL-3.0", "a/b/c/two.py"),
        "a/b/COPYING": ("Apache-2.0", "a/LICENSE.txt"),
        "d/three.py": ("MIT", "LICENSE"),
        "ab/four.py": ("MIT", "LICENSE"),
    }
    assert sorted(str(r.licence) for r in done if r.path is None) == ["MPL-2.0", "None"]
    assert scan_licences(no_docs.selectExpr("text as path", "text")).count() == 0


APACHE_HEADER = """/*
 * Copyright 2019 Example Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     https://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */
"""
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License along
# with this program; if not, write to the Free Software Foundation, Inc.,
# 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.
"""
BSD_HEADER = """// Copyright 2012 The Example Authors. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file.
"""


def test_usual_headers_and_licence_files(spark):
    code = "import os\n\ndef main():\n    return os.getcwd()\n" * 20
    owner = "Copyright (c) 2020 Example Authors\n\n"
    texts = dict(full_texts())
    files = {f"{name}/LICENSE": (owner + text, name) for name, text in texts.items()}
    files |= {f"{name}/src/main.py": (code, name) for name in texts}
    files |= {
        "a.java": (APACHE_HEADER + code, "Apache-2.0"),
        "b.py": ("#!/usr/bin/python\n" + GPL_HEADER + code, "GPL-2.0"),
        "c.go": (BSD_HEADER + code, "BSD-3-Clause"),
        "d.js": ("/*\n" + owner + texts["MIT"] + "*/\n" + code, "MIT"),
        "e.c": ("/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */\n" + code, "(GPL-2.0-only OR MIT)"),
        "f.py": (code, None),
    }
    rows = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.licence for r in scan_licences(rows).collect()} == {path: name for path, (_, name) in files.items()}
