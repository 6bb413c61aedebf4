"""Find licence statements in texts with ordered signature rules.

Four base phrases are counted wherever their words stand side by side.  On top
of them stand a few hundred rules, one for each licence name and each way of
granting it, and sentences by which a licence's own text is known even where it
doesn't name itself.  A keyword gate decides which texts and which rules are tried at
all; of overlapping detections the enclosing one stays, and of equal ones the
rule of higher priority.  Everything is column expressions on one row at a
time: no shuffle, and most texts end at the gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.spans import bound, match_spans

#: Characters of a word: digits, letters A-Z in either case and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Base phrases and their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Texts without any of these hold no licence statement: (keyword, pattern that must match too).
GATE = (("licen", None), ("copyleft", None), ("spdx", None), ("cc", rf"cc{BREAK}+by|\bcc0\b"),
        ("under", rf"(?:released|distributed|available|published|provided|covered){BREAK}+under{BREAK}"),
        ("hereby", rf"hereby{BREAK}+granted"), ("redistribut", None), ("endorse", None), ("unencumbered", None),
        ("plainly", rf"plainly{BREAK}+marked"), ("fuck", None), ("source", rf"source{BREAK}+code{BREAK}+form"),
        ("whatever", rf"whatever{BREAK}+you{BREAK}+want"), ("waived", None), ("openssl", None),
        ("remix", None), ("commercial", rf"for{BREAK}+commercial{BREAK}+purposes"), ("typefaces", None), ("semblance", None),
        ("consortium", None), ("acknowledg", None), ("mpl", rf"the{BREAK}+mpl{BREAK}"), ("anyone", rf"anyone{BREAK}+is{BREAK}+free{BREAK}+to"),
        ("service", rf"(?:as{BREAK}+a|managed){BREAK}+service"), ("php", rf"called{BREAK}+php"), ("cryptographic", None))

#: label: (keyword that must occur, names as patterns over lower-case words with single blanks)
NAMES = {
    "gpl-2.0": ("general public", r"gnu general public license(?: gpl)? (?:v|version )2(?: 0)?"),
    "gpl-3.0": ("general public", r"gnu general public license(?: gpl)? (?:v|version )3(?: 0)?"),
    "gpl": ("g", r"(?:gnu )?(?:gpl(?: ?v?[123])?|general public license)"),
    "lgpl": ("l", r"(?:gnu )?(?:lgpl(?: ?v?[23](?: 1)?)?|(?:lesser|library) general public license)"),
    "agpl": ("a", r"(?:gnu )?(?:agpl(?: ?v?3)?|affero general public license)"),
    "gfdl": ("free doc", r"gnu free documentation license|gfdl"),
    "apache-2.0": ("apache", r"apache(?: software)?(?: license)?(?: v| version)? ?2(?: 0)?"),
    "apache": ("apache", r"apache(?: software)?"),
    "mit": ("mit", r"mit|x11 mit"),
    "x11": ("x11", r"x11"),
    "bsd-2-clause": ("bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    "bsd": ("bsd", r"bsd"),
    "isc": ("isc", r"isc"),
    "mpl": ("m", r"(?:mozilla public license|mozilla|mpl)(?: v| version)?(?: ?[12](?: [01])?)?"),
    "epl": ("e", r"(?:eclipse public license|epl)(?: v| version)?(?: ?[12](?: 0)?)?"),
    "cddl": ("c", r"(?:common development and distribution license|cddl)(?: 1 [01])?"),
    "eupl": ("eu", r"(?:european union public licen[cs]e|eupl)(?: v?1 [012])?"),
    "cc-by-nc-nd": ("nc", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)(?: [1-4] 0)?"),
    "cc-by-nc-sa": ("nc", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] 0)?"),
    "cc-by-nc": ("n", r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] 0)?"),
    "cc-by-nd": ("n", r"(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv\w*)(?: [1-4] 0)?"),
    "cc-by-sa": ("s", r"(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: [1-4] 0)?"),
    "cc-by": ("c", r"(?:cc|creative commons) (?:by|attribution)(?: [1-4] 0)?"),
    "cc0": ("cc", r"(?:cc0|creative commons zero)(?: 1 0)?"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("w", r"wtfpl|do what the fuck you want to public license"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "boost": ("b", r"boost software|boost|bsl 1 0"),
    "artistic": ("artistic", r"(?:perl )?artistic(?: license)?(?: 2 0)?"),
    "python": ("p", r"python software foundation|psf|python"),
    "php": ("php", r"php"),
    "ruby": ("ruby", r"ruby"),
    "openssl": ("openssl", r"openssl(?: ssleay)?"),
    "postgresql": ("postgresql", r"postgresql"),
    "w3c": ("w3c", r"w3c(?: software)?"),
    "ofl": ("o", r"(?:sil )?open font license|ofl 1 1"),
    "odbl": ("o", r"open (?:data commons open )?database license|odbl"),
    "odc-by": ("o", r"open data commons attribution(?: license)?|odc by"),
    "pddl": ("p", r"public domain dedication(?: and license)?|pddl"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "afl": ("a", r"academic free(?: license)?(?: 3 0)?|afl 3 0"),
    "osl": ("o", r"open software license(?: 3 0)?|osl 3 0"),
    "ms-pl": ("m", r"microsoft public(?: license)?|ms pl"),
    "ms-rl": ("m", r"microsoft reciprocal(?: license)?|ms rl"),
    "beerware": ("beer", r"beer ?ware"),
}

#: Ways of granting a licence, in order of priority, with the confidence of each; NAME stands for the licence's name.
GRANTS = (
    (r"spdx license identifier NAME", 1.0),
    (r"licen[cs]ed (?:to you )?under (?:the )?(?:terms of )?(?:the )?NAME(?: licen[cs]e)?", 0.95),
    (r"(?:released|distributed|available|published|provided|covered) under (?:the )?(?:terms of )?(?:the )?NAME(?: licen[cs]e)?", 0.9),
    (r"(?:subject to|governed by|see|as per) (?:the )?(?:terms of )?(?:the )?NAME licen[cs]e", 0.8),
    (r"licen[cs]e(?: is)? (?:the )?NAME", 0.75),
    (r"NAME licen[cs]e", 0.7),
)
BASE_CONFIDENCE = 0.7

#: Sentences of the licences' own texts and notices: (keyword that must occur, pattern, label).  The gate lets each through.
BODIES = (
    ("obtaining a copy", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                         r"documentation files(?: the software)? to deal in", "mit"),
    ("obtaining a copy", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                         r"documentation files(?: the software)? to deal with", "ncsa"),
    ("person or organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
     "boost"),
    ("with or without fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
                            r"granted provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("written agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and "
                          r"without a written agreement is hereby granted", "postgresql"),
    ("source and binary", r"redistribution and use in source and binary forms with or without modification are permitted provided that the "
                          r"following conditions are met", "bsd"),
    ("endorse or promote", r"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products derived from this software",
     "bsd-3-clause"),
    ("plainly marked", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
     "zlib"),
    ("unencumbered", r"this is free and unencumbered software released into the public domain", "unlicense"),
    ("the fuck you want", r"you just do what the fuck you want to", "wtfpl"),
    ("retain this notice", r"as long as you retain this notice you can do whatever you want with this stuff", "beerware"),
    ("neighboring rights", r"waived all copyright and related or neighboring rights", "cc0"),
    ("openssl project", r"this product includes software developed by the openssl project", "openssl"),
    ("source code form", r"this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("redistribute it", r"redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribute it", r"redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license", "lgpl"),
    ("redistribute it", r"redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("compliance with the license", r"you may not use this file except in compliance with the license", "apache-2.0"),
    ("applicable law", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an "
                       r"as is basis without warranties or conditions of any kind", "apache-2.0"),
    ("royalty free irrevocable", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable "
                                 r"copyright license", "apache-2.0"),
    ("freedom to share", r"the licenses for most software are designed to take away your freedom to share and change it", "gpl-2.0"),
    ("free copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works", "gpl-3.0"),
    ("verbatim copies", r"everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed", "gpl"),
    ("incorporates the terms", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3", "lgpl"),
    ("network server", r"free copyleft license for software and other kinds of works specifically designed to ensure cooperation with the community "
                       r"in the case of network server software", "agpl"),
    ("this document under", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation "
                            r"license", "gfdl"),
    ("mpl was not", r"if a copy of the mpl was not distributed with this file you can obtain one at", "mpl"),
    ("accompanying program", r"the accompanying program is provided under the terms of this eclipse public license", "epl"),
    ("contents of this file", r"the contents of this file are subject to the terms of the common development and distribution license", "cddl"),
    ("applies to the work", r"this european union public licence the eupl applies to the work", "eupl"),
    ("appropriate credit", r"you must give appropriate credit provide a link to the license and indicate if changes were made", "cc-by"),
    ("the same license", r"if you remix transform or build upon the material you must distribute your contributions under the same license as the "
                         r"original", "cc-by-sa"),
    ("commercial purposes", r"you may not use the material for commercial purposes", "cc-by-nc"),
    ("modified material", r"if you remix transform or build upon the material you may not distribute the modified material", "cc-by-nd"),
    ("typefaces", r"no copy of one or more of the font software typefaces may be sold by itself", "ofl"),
    ("semblance of artistic", r"the copyright holder maintains some semblance of artistic control over the development of the package", "artistic"),
    ("psf is making", r"psf is making python available to licensee on an as is basis", "python"),
    ("called php", r"products derived from this software may not be called php", "php"),
    ("you the licensee", r"by obtaining using and or copying this work you the licensee agree that you have read understood and will comply with",
     "w3c"),
    ("use the database", r"the licensor grants to you a worldwide royalty free non exclusive terminable but only under section 9 license to use the "
                         r"database", "odbl"),
    ("accompanying software", r"this license governs use of the accompanying software if you use the software you accept this license", "ms-pl"),
    ("and without fee", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby "
                        r"granted provided that the above copyright notice appear in all copies", "hpnd"),
    ("is hereby granted the", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
                              r"the software is provided as is", "0bsd"),
    ("x consortium", r"except as contained in this notice the name of the x consortium shall not be used in advertising", "x11"),
    ("following acknowledg", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
     "bsd-4-clause"),
    ("cryptographic software", r"this product includes cryptographic software written by eric young", "openssl"),
    ("anyone is free", r"anyone is free to copy modify publish use compile sell or distribute this software", "unlicense"),
    ("otherwise infringe", r"each contributor licenses you to do everything with this software that would otherwise infringe that contributor s "
                           r"copyright in it", "blueoak"),
    ("french law", r"this software is governed by the cecill(?: [bc])? license under french law", "cecill"),
    ("non production use", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use "
                           r"of the licensed work", "busl-1.1"),
    ("as a service", r"if you make the functionality of the program or a modified version available to third parties as a service", "sspl"),
    ("managed service", r"you may not provide the software to third parties as a hosted or managed service", "elastic-2.0"),
)
BODY_CONFIDENCE = 0.95


def rules() -> list[tuple[str, str, str, int, float]]:
    """(keyword, pattern, label, priority, confidence) for every name and grant, then the bodies; a lower priority wins."""
    out = []
    for rank, (grant, confidence) in enumerate(GRANTS):
        for order, (label, (keyword, name)) in enumerate(NAMES.items()):
            pattern = f"(?<= ){grant.replace('NAME', f'(?:{name})')}(?= )"
            out.append((keyword, pattern, label, rank * len(NAMES) + order, confidence))
    return out + [(keyword, f"(?<= ){pattern}(?= )", label, len(out) + order, BODY_CONFIDENCE)
                  for order, (keyword, pattern, label) in enumerate(BODIES)]


def _phrase_pattern(phrase: str) -> str:
    return f"{BREAK}+".join(phrase.split())


#: Any base phrase as whole words.  No phrase can begin inside another, so one leftmost pass finds every place.
BASE_PATTERN = rf"(?i)(?<!{WORD})(?:{'|'.join(map(_phrase_pattern, BASE))})(?!{WORD})"


def word_count(text: Column) -> Column:
    """Words of a text: the pieces between breaks, without the empty ones that a break at either end leaves."""
    pieces = F.split(text, f"{BREAK}++", -1)
    return (F.size(pieces) - F.when(F.element_at(pieces, 1) == "", 1).otherwise(0)
            - F.when((F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0))


def may_hold_license(text: Column) -> Column:
    """The keyword gate over a lower-case text."""
    found = F.lit(False)
    for keyword, pattern in GATE:
        found = found | (F.contains(text, F.lit(keyword)) & text.rlike(pattern) if pattern
                         else F.contains(text, F.lit(keyword)))
    return found


def _detections(words: Column) -> Column:
    """What the rules find in ``words`` (lower case, single blanks, a blank at both ends).

    A rule runs only where its keyword occurs.  A detection inside another is
    dropped: in order of start, longest first, then priority, it ends no later
    than one before it.
    """
    table = F.array(*[
        F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(name).alias("label"),
                 F.lit(rank).alias("priority"), F.lit(sure).alias("confidence"))
        for k, p, name, rank, sure in rules()])
    tried = F.filter(table, lambda r: F.contains(words, r["keyword"]) & F.rlike(words, r["pattern"]))
    found = F.flatten(F.transform(tried, lambda r: F.transform(
        bound(F.regexp_extract_all(words, r["pattern"], F.lit(0)), lambda hits: match_spans(
            hits, F.split(words, r["pattern"], -1))),
        lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), r["priority"].alias("priority"),
                           r["label"].alias("label"), r["confidence"].alias("confidence")))))
    kind = "struct<reach:int,kept:array<struct<start:int,minus_end:int,priority:int,label:string,confidence:double>>>"
    nothing = F.struct(F.lit(-1).alias("reach"), F.array().alias("kept")).cast(kind)
    return F.aggregate(
        F.sort_array(found), nothing,
        lambda state, d: F.when(-d["minus_end"] <= state["reach"], state).otherwise(
            F.struct((-d["minus_end"]).alias("reach"), F.concat(state["kept"], F.array(d)).alias("kept"))).cast(kind),
        lambda state: state["kept"])


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what licence statements each text holds; rows and other columns stay as they are.

    ``n_words`` words of the text; ``n_base`` places of base phrases;
    ``first_word`` and ``last_word`` their smallest and largest start in words
    from 0 (null without any); ``base_found`` their distinct labels, sorted;
    ``licenses`` the rules' detections (start, minus_end, priority, label,
    confidence) over the text's lower-case words.  A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    gated = (
        docs.withColumn("n_words", word_count(whole).cast("bigint"))
        .withColumn("_lower", F.lower(F.col(text)))
        .withColumn("_gated", F.when(may_hold_license(F.col("_lower")), F.col(text)))
        .withColumn("_hits", F.coalesce(F.regexp_extract_all("_gated", F.lit(BASE_PATTERN), F.lit(0)),
                                        F.array().cast("array<string>")))
        .withColumn("_gaps", F.when(F.size("_hits") > 0, F.split("_gated", BASE_PATTERN, -1)))
        .withColumn("_words", F.when(F.col("_gated").isNotNull(), F.concat(
            F.lit(" "), F.lower(F.array_join(F.regexp_extract_all("_gated", F.lit(f"{WORD}++"), F.lit(0)), " ")),
            F.lit(" "))))
    )
    labels = F.create_map(*[F.lit(x) for pair in BASE.items() for x in pair])
    any_hit = F.size("_hits") > 0
    last = F.element_at("_hits", -1)
    plain = lambda hit: F.lower(F.array_join(F.regexp_extract_all(hit, F.lit("[A-Za-z]+"), F.lit(0)), " "))
    return (
        gated.withColumn("n_base", F.size("_hits").cast("bigint"))
        .withColumn("first_word", F.when(any_hit, word_count(F.element_at("_gaps", 1))).cast("bigint"))
        .withColumn("last_word", F.when(any_hit, F.col("n_words") - word_count(F.element_at("_gaps", -1))
                                        - word_count(last)).cast("bigint"))
        .withColumn("base_found", F.array_sort(F.array_distinct(
            F.transform("_hits", lambda hit: F.element_at(labels, plain(hit))))))
        .withColumn("licenses", F.coalesce(F.when(F.col("_words").isNotNull(), _detections(F.col("_words"))),
                                           F.array().cast("array<struct<start:int,minus_end:int,priority:int,"
                                                          "label:string,confidence:double>>")))
        .drop("_lower", "_gated", "_hits", "_gaps", "_words")
    )


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``labels`` joins the base phrases' labels and the rules'; ``score`` is the
    confidence of the surest detection, 0 without any.
    """
    found = scan_licenses(docs.select("doc_id", "text"))
    by_rule = F.transform("licenses", lambda d: d["label"])
    surest = F.coalesce(F.array_max(F.transform("licenses", lambda d: d["confidence"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_found", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_found", by_rule)), ",").alias("labels"),
        F.greatest(surest, F.when(F.col("n_base") > 0, F.lit(BASE_CONFIDENCE)).otherwise(F.lit(0.0))).alias("score"))
