"""Licence recognition: known sentences become identifiers, and rules match sequences of them.

A text is cut into sentences, each is reduced to its lower-case words, and
sentences that occur in licence texts are replaced by short identifiers.  A
rule is a sequence of identifiers that must follow one another, other known
sentences not coming between.  Rules are ordered: the sentences that one rule
has used are not open to later ones, so a full licence text is not reported
again as a notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of common public licences and notices, with the identifiers that rules use.  Each is what stands between two
# ends of sentences, so what a notice says before a colon is a sentence of its own.
SENTENCES = {
    "mit_title": "MIT License",
    "mit_grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit_as_is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit_released": "Released under the MIT License.",
    "mit_licensed": "Licensed under the MIT License.",
    "apache_licensed": "Licensed under the Apache License, Version 2.0.",
    "apache_header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache_comply": "you may not use this file except in compliance with the License.",
    "apache_copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3_licensed": "This work is licensed under the GNU General Public License, version 3.",
    "gpl_terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl_hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd_conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd_source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd_binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd_endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc_by_nc_licensed": "Licensed under CC BY-NC 4.0.",
    "cc_by_licensed": "Licensed under CC BY 4.0.",
    "cc_by_sa_licensed": "Licensed under CC BY-SA 4.0.",
    "cc0_licensed": "Released under CC0 1.0.",
    "rights_reserved": "All rights reserved.",
}

# Rules in the order in which they are tried.
RULES = (
    ("MIT", ("mit_grant", "mit_notice", "mit_as_is")),
    ("Apache-2.0", ("apache_header", "apache_comply", "apache_copy")),
    ("Apache-2.0", ("apache_header", "apache_comply")),
    ("GPL-3.0-or-later", ("gpl_terms", "gpl_hope")),
    ("BSD-3-Clause", ("bsd_conditions", "bsd_source", "bsd_binary", "bsd_endorse")),
    ("BSD-2-Clause", ("bsd_conditions", "bsd_source", "bsd_binary")),
    ("GPL-3.0-or-later", ("gpl_terms",)),
    ("GPL-3.0", ("gpl3_licensed",)),
    ("Apache-2.0", ("apache_licensed",)),
    ("MIT", ("mit_released",)),
    ("MIT", ("mit_licensed",)),
    ("MIT", ("mit_title",)),
    ("CC-BY-NC-4.0", ("cc_by_nc_licensed",)),
    ("CC-BY-SA-4.0", ("cc_by_sa_licensed",)),
    ("CC-BY-4.0", ("cc_by_licensed",)),
    ("CC0-1.0", ("cc0_licensed",)),
    ("all-rights-reserved", ("rights_reserved",)),
)

# A sentence ends at a stop before white space, or at an empty line.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits in words, one space between."""
    return F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(text: Column) -> Column:
    """The identifiers of the known sentences in ``text``, in order.

    Full licence texts wrap their sentences over lines, while notices stand
    on a line of their own, often below a heading without a stop.  So what is
    not known as a whole is looked up line by line.
    """
    table = F.create_map(*[part for name, s in SENTENCES.items() for part in (normalised(F.lit(s)), F.array(F.lit(name)))])

    def known(sentence: Column) -> Column:
        return F.try_element_at(table, normalised(sentence))

    def known_lines(sentence: Column) -> Column:
        return F.flatten(F.array_compact(F.transform(F.split(sentence, "\n"), known)))

    return F.flatten(F.transform(F.split(text, SENTENCE_END), lambda s: F.coalesce(known(s), known_lines(s))))


def matched_licenses(identifiers: Column) -> Column:
    """The licences whose rules match, by trying the rules in order on the text of the sequence."""
    rest = F.concat(F.lit("|"), F.array_join(identifiers, "||"), F.lit("|"))
    found = []
    for license_id, rule in RULES:
        wanted = "".join(f"|{name}|" for name in rule)
        found.append(F.when(F.contains(rest, F.lit(wanted)), F.lit(license_id)))
        rest = F.replace(rest, F.lit(wanted), F.lit("/"))
    return F.array_distinct(F.array_compact(F.array(*found)))


def document_licenses(docs: DataFrame) -> DataFrame:
    """Every document with its licence sentences and the licences they make up.

    Returns doc_id, sentences and licenses, both arrays; they are empty for
    null and empty texts and where nothing is known.
    """
    read = docs.select("doc_id", known_sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    return read.select("doc_id", "sentences", matched_licenses(F.col("sentences")).alias("licenses"))
