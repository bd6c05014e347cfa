"""Test detection of licence notices and texts in various formats. Copyright holders are fictional."""

import textwrap

from tests.compare import sorted_rows
from tests.llm.corpora import documents, make_edge_case_documents
from tillhouse.llm.licences import scan_licences

MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, subject to these conditions:'
)
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the Software."
)
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
)
NO_ENDORSEMENT = (
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
GNU_NOTICE = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
    "(at your option) any later version."
)


def as_block_comment(*paragraphs: str) -> str:
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(paragraph, 60), " * ") for paragraph in paragraphs
    )


def test_detects_licences_from_sentence_sequences(spark):
    expected = {
        "Some prose.\nReleased under the MIT licence. More prose.": (
            ["MIT"],
            "permissive",
        ),
        "Licensed under the Apache License, Version 2.0.": (
            ["Apache-2.0"],
            "permissive",
        ),
        "This work is licensed under the GNU General Public License, version 3.": (
            ["GPL-3.0-only"],
            "copyleft",
        ),
        "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
        "Dual licensed under MIT or GPLv2": (["MIT", "GPL-2.0-only"], "copyleft"),
        "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
        "Available under the Creative Commons Attribution-ShareAlike License": (
            ["CC-BY-SA"],
            "copyleft",
        ),
        "This is subject to the terms of the Mozilla Public License, v. 2.0.": (
            ["MPL-2.0"],
            "weak_copyleft",
        ),
        "ALL RIGHTS RESERVED.!!": (["All-Rights-Reserved"], "reserved"),
        "This is not licensed under the MIT License.": ([], "none"),
        "The MIT License is popular. It was published under protest. Apache 2.0 is too.": (
            [],
            "none",
        ),
        as_block_comment(GNU_NOTICE): (["LGPL-2.1-or-later"], "weak_copyleft"),
        as_block_comment(MIT_PERMISSION, MIT_NOTICE, AS_IS): (["MIT"], "permissive"),
        as_block_comment(MIT_PERMISSION, AS_IS): (["MIT-0"], "permissive"),
        as_block_comment(MIT_NOTICE, AS_IS, MIT_PERMISSION): ([], "unknown"),
        as_block_comment(MIT_PERMISSION, MIT_NOTICE, "Never sell it.", AS_IS): (
            [],
            "unknown",
        ),
        as_block_comment("All rights reserved.", *BSD, AS_IS): (
            ["All-Rights-Reserved", "BSD-2-Clause"],
            "permissive",
        ),
        as_block_comment(*BSD, NO_ENDORSEMENT, AS_IS): (["BSD-3-Clause"], "permissive"),
        "Filler under words. " * 5000
        + "Released into the public domain.": (["Public-Domain"], "public_domain"),
    }
    scanned_df = scan_licences(documents(spark, expected)).select(
        "text", "licenses", "license_category"
    )
    assert {
        text: (licences, category)
        for text, licences, category in sorted_rows(scanned_df)
    } == expected


def test_edge_cases_have_no_licence_and_plan_has_no_python_udfs(spark, capsys):
    docs = make_edge_case_documents(spark, "licenses", "license_sentences").repartition(
        2
    )
    scanned_df = scan_licences(docs).select(
        "licenses", "license_category", "license_sentences"
    )
    assert (
        sorted_rows(scanned_df) == [([], "none", [])] * 9
        and scan_licences(docs.limit(0)).isEmpty()
    )
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out
