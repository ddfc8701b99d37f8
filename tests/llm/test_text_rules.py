"""URL rules, licence notices, rule counts and the language model."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from made_up import prose
from mercata.llm.license_scan import TEMPLATES, Template, scan_licenses, scan_texts
from mercata.llm.text_arrays import texts_of
from mercata.llm.url_filter import LABELLED_URLS_SQL, judge_urls, train_url_model


def test_url_verdicts(spark):
    urls = {
        "http://a.example.com/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://x.com/": ("x.com", "/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/2://c": ("b.net", "/fr/2://c", "net/fr/", "block"),
        "http://free-casino.org/bonus": ("free-casino.org", "/bonus", None, "block"),
        "http://library.org/en/12": ("library.org", "/en/12", None, "allow"),
        "http://x.com": ("x.com", "", None, None), "no scheme": ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url) for i, url in enumerate([*urls, None])], "page_id long, url string")
    rows = judge_urls(pages, train_url_model(spark.sql(LABELLED_URLS_SQL))).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, [*urls.values(), ("", "", None, None)], strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")


def test_licence_notices(spark, docs, no_docs):
    notices = {
        1: ("Intro. Released under the MIT-License, and under the MIT license", 2, 3, 8, "mit", "mit"),
        2: ("Licensed under the Apache License,\nVersion 2.0", 1, 3, 3, "apache-2", "apache-2"),
        3: ("This work is licensed under GNU General Public License version 3", 0, None, None, "", "gpl-3"),
        4: ("the mit board, under oath", 0, None, None, "", ""),
        5: (prose(9, 3000) + " CC BY-NC " + prose(8, 3000), 1, 3000, 3000, "cc-by-nc", "cc-by-nc"),
        6: (None, 0, None, None, "", ""),
    }
    rows = scan_licenses(spark.createDataFrame([(k, v[0]) for k, v in notices.items()], "doc_id long, text string"))
    for row in rows.collect():
        found = (row.n_base, row.first_word, row.last_word, row.base_labels, row.labels)
        expected = notices[row.doc_id][1:]
        assert found[0] == expected[0] and found[3:] == expected[3:], row
        if row.doc_id != 1:
            assert found == expected
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(no_docs).count() == 0


def _labels(text: str) -> str:
    templates = [Template.of(notice, label, required, {}, 0.8) for notice, label, *required in TEMPLATES]
    return scan_texts(next(texts_of(pa.array([text]))), [], templates)[5][0]


def test_notices_of_neighbouring_licences():
    for notice, label, *_ in TEMPLATES:
        assert label in _labels(f"before {notice} after").split(","), notice
    grant = "Permission is hereby granted, free of charge, to any person "
    file_rule = "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    gnu = "This work is licensed under the GNU "
    for text, label in {
        "Released under the Apache License": "",
        grant + "or organization obtaining a copy of the software and accompanying documentation covered by this license": "",
        grant + "obtaining a copy of the Font Software, to use, study, copy, merge, embed": "",
        "Licensed under the Mozilla Public License, version 2.0": "",
        "Licensed under the Apache License, Version 1.0": "",
        "subject to the Mozilla Public License Version 1.1 (the License); " + file_rule + "http://www.mozilla.org/MPL/": "",
        file_rule + "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
        gnu + "General Public License version 2": "",
        gnu + "Lesser General Public License version 3": "",
        gnu + "Affero General Public License version 3": "",
        gnu + "General Public License v3": "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License": "",
        "Redistribution and use in source and binary forms, without modification, are permitted": "",
        "Licensed under a Creative Commons Attribution License": "",
        "Licensed under a Creative Commons Attribution-Non-Commercial License": "cc-by-nc",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
    }.items():
        assert _labels(text) == label, text


def _counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(line.strip("\t\n\v\f\r ")) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)
