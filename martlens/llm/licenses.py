"""Find licence statements in texts with ordered signature rules.

Rules work on a text's words (lower case, one space between them), so marks and line breaks make no
difference.  Every licence has a keyword that its name always holds, and several signatures: a grant
("licensed under the ..."), an identifier line, the name with the word "licence", and the bare name where
it is unmistakable.  Only texts that speak of licences at all are looked at, and a text meets only the
rules whose keyword it holds.  Of overlapping detections, one that lies inside another with the same or
a better priority is dropped.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlens.llm.words import marked_pieces, word_count, words_of

# Statements whose every place is reported: label and words.
STATEMENTS = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

# label | keyword | name, as a pattern over words | 1 if the bare name is unmistakable
LICENSES = """
mit | mit | mit(?: x11)? | 0
mit | expat | expat | 0
mit | permission | permission is hereby granted free of charge to any person obtaining a copy | 1
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted | 1
mit-0 | mit | mit (?:no attribution|0) | 1
apache-2 | apache | apache(?: software)?(?: license)?(?: version)?(?: v)? ?2(?: 0)? | 1
apache-1.1 | apache | apache(?: software)?(?: license)?(?: version)? 1 1 | 1
apache-1.0 | apache | apache(?: software)?(?: license)?(?: version)? 1 0 | 1
gpl-3 | gpl | gpl ?(?:version |v)?3(?: 0)? | 1
gpl-3 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?3(?: 0)? | 1
gpl-2 | gpl | gpl ?(?:version |v)?2(?: 0)? | 1
gpl-2 | general | (?:gnu )?general public license(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?2(?: 0)? | 1
gpl | general | gnu general public license | 1
gpl-3 | gplv3 | gplv3 | 1
gpl-2 | gplv2 | gplv2 | 1
lgpl-3 | lgplv3 | lgplv3 | 1
agpl-3 | agplv3 | agplv3 | 1
lgpl-3 | lgpl | lgpl ?(?:version |v)?3(?: 0)? | 1
lgpl-2.1 | lgpl | lgpl ?(?:version |v)?2 1 | 1
lgpl-3 | lesser | (?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)? | 1
lgpl-2.1 | lesser | (?:gnu )?lesser general public license(?: version| v)? ?2 1 | 1
lgpl | lesser | gnu lesser general public license | 1
agpl-3 | agpl | agpl ?(?:version |v)?3(?: 0)? | 1
agpl-3 | affero | (?:gnu )?affero general public license(?:(?: version| v)? ?3(?: 0)?)? | 1
gfdl | documentation | gnu free documentation license(?: version 1 [0-3])? | 1
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) | 1
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd) | 1
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd) | 1
bsd-0-clause | 0bsd | 0bsd | 1
bsd | bsd | bsd(?: style)? | 0
isc | isc | isc | 0
mpl-2 | mozilla | mozilla public license(?: version| v)? ?2(?: 0)? | 1
mpl-1.1 | mozilla | mozilla public license(?: version| v)? ?1 1 | 1
mpl-2 | mpl | mpl ?(?:version |v)?2(?: 0)? | 1
epl-2 | eclipse | eclipse public license(?: version| v)? ?2(?: 0)? | 1
epl-1 | eclipse | eclipse public license(?: version| v)? ?1(?: 0)? | 1
cddl-1 | cddl | cddl(?: version| v)?(?: 1 [01])? | 1
cddl-1 | distribution | common development and distribution license(?: version)?(?: 1 [01])? | 1
cpl-1 | common | common public license(?: version)?(?: 1 0)? | 1
eupl-1.2 | eupl | eupl(?: version| v)?(?: ?1 2)? | 1
eupl-1.2 | union | european union public licen[cs]e(?: version| v)?(?: ?1 2)? | 1
artistic-2 | artistic | artistic license(?: version)? 2(?: 0)? | 1
artistic-1 | artistic | artistic license(?: version)? 1(?: 0)? | 1
bsl-1 | boost | boost software license(?: version)?(?: 1 0)? | 1
busl-1.1 | business | business source license(?: version)?(?: 1 1)? | 1
sspl-1 | server | server side public license(?: version)?(?: 1)? | 1
elastic-2 | elastic | elastic license(?: version)?(?: 2(?: 0)?)? | 1
zlib | zlib | zlib(?: libpng)? | 0
unlicense | unlicense | (?:the )?unlicense | 1
wtfpl | wtfpl | wtfpl(?: version 2)? | 1
ofl-1.1 | font | (?:sil )?open font license(?: version)?(?: 1 1)? | 1
psf-2 | python | python software foundation license(?: version)?(?: 2)? | 1
php-3 | php | php license(?: version)?(?: 3(?: 01)?)? | 1
postgresql | postgresql | postgresql | 0
openssl | openssl | openssl | 0
ms-pl | microsoft | microsoft public license | 1
ms-rl | microsoft | microsoft reciprocal license | 1
odbl-1 | database | open (?:data commons )?database license(?: version)?(?: 1 0)? | 1
odc-by-1 | commons | open data commons attribution license(?: version)?(?: 1 0)? | 1
pddl-1 | commons | open data commons public domain dedication(?: and license)? | 1
public-domain | domain | (?:released into|dedicated to|in) the public domain | 1
all-rights-reserved | reserved | copyright(?: c)?(?: [^ ]+){1,8} all rights reserved | 1
"""
# Creative Commons licences: short names and the words of their long names.
ATTRIBUTIONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution share ?alike",
    "cc-by-nd": "attribution no ?deriv(?:ative|ativ)(?:e|es|s)?(?: works)?",
    "cc-by-nc": "attribution non ?commercial",
    "cc-by-nc-sa": "attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "attribution non ?commercial no ?deriv(?:ative|ativ)(?:e|es|s)?(?: works)?",
}
GRANT = "(?:licen[cs]ed|released|distributed|available|provided|published|redistributed|covered|made available|subject to|governed|use) (?:under|by|to|of)(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)?"
# Priority, certainty and pattern of each signature; NAME stands for a licence's name.
SIGNATURES = (
    (1, 1.0, f"{GRANT} NAME(?: licen[cs]e)?"),
    (2, 0.95, "spdx license identifier NAME"),
    (3, 0.8, "(?:the )?NAME licen[cs]e"),
    (4, 0.6, "NAME"),
)
# Lower-case strings of which every text with a licence statement holds one.
HINTS = ("licen", "copyright", "gpl", "spdx", "creative", "domain", "eupl", "wtfpl", "cddl", "apache", "mozilla", "mpl", "bsd", "cc0", "zlib", "postgresql", "openssl", "hereby", "redistribution")
# Names that are part of many other words count only after a grant's last words, or as "MIT-0".
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHORT_NAMES = rf"(?i)(?:under|by|to|of){BETWEEN}(?:(?:the|an?|terms|and|conditions|of){BETWEEN})*(?:mit|isc)|mit{BETWEEN}(?:0|no{BETWEEN}attribution)"
SHORT_ATTRIBUTION = rf"(?i)cc{BETWEEN}(?:by|0|zero)"


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """All rules: keyword, label, priority, certainty and pattern (over words with single spaces)."""
    names = [tuple(x.strip() for x in line.split(" | ")) for line in LICENSES.strip().splitlines()]
    for label, words in ATTRIBUTIONS.items():
        version = "(?: (?:version )?[1-4](?: [05])?)?(?: international| unported)?"
        names.append((label, "cc", label.replace("-", " ") + version, "1"))
        names.append((label, "creative", f"creative commons {words}(?: public)?(?: licen[cs]e)?{version}", "1"))
    names.append(("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?", "1"))
    names.append(("cc0-1", "creative", "creative commons zero(?: 1 0)?(?: universal)?", "1"))
    return [
        (keyword, label, priority, certainty, " " + signature.replace("NAME", f"(?:{name})") + "(?= )")
        for label, keyword, name, plain in names
        for priority, certainty, signature in SIGNATURES
        if priority < 4 or plain == "1"
    ]


def spoken_of(text: Column) -> Column:
    """True if a text may hold a licence statement."""
    low = F.lower(text)
    found = F.contains(low, F.lit("cc")) & F.rlike(text, F.lit(SHORT_ATTRIBUTION))
    for hint in HINTS:
        found = found | F.contains(low, F.lit(hint))
    named = F.contains(low, F.lit("mit")) | F.contains(low, F.lit("isc"))
    found = found | (named & F.rlike(text, F.lit(SHORT_NAMES)))
    return F.coalesce(found, F.lit(False))


def detect_licenses(documents: DataFrame) -> DataFrame:
    """Detections (doc_id, label, certainty, first_word, last_word) left after suppression.

    Rows are documents that hold licence statements; null or empty texts have none.
    """
    rules = documents.sparkSession.createDataFrame(
        signature_rules(), "keyword string, label string, priority int, certainty double, pattern string"
    )
    keywords = F.array(*(F.lit(k) for k in sorted({r[0] for r in signature_rules()})))
    line = F.concat(F.lit(" "), F.array_join(words_of(F.col("text")), " "), F.lit(" "))
    lines = documents.where(spoken_of(F.col("text"))).select("doc_id", line.alias("line"))
    # A keyword may stand inside a word, as in "gpl3" or "freebsd".
    gated = lines.select("doc_id", "line", F.explode(F.filter(keywords, lambda k: F.contains("line", k))).alias("keyword"))
    met = gated.join(rules, "keyword").where(F.expr("line rlike pattern"))
    pieces = met.select(
        "doc_id", "label", "priority", "certainty", "pattern",
        F.posexplode_outer(F.transform(marked_pieces(F.col("line"), F.col("pattern")), lambda p: F.size(F.split(p, " ")) - 1)).alias("at", "size"),
    )
    before = W.partitionBy("doc_id", "pattern").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    spans = (
        pieces.withColumn("first_word", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("int"))
        .where(F.col("at") % 2 == 1)
        .withColumn("last_word", F.col("first_word") + F.col("size") - 1)
    )
    # Earlier and longer detections come first; one that ends no later than any of them lies inside it.
    earlier = W.partitionBy("doc_id").orderBy("first_word", F.desc("last_word"), "priority", F.desc(F.length("label")), "label", "pattern")
    covered = F.lit(False)
    for priority, _, _ in SIGNATURES:
        reach = F.max(F.when(F.col("priority") == priority, F.col("last_word"))).over(earlier.rowsBetween(W.unboundedPreceding, -1))
        covered = covered | ((F.col("priority") >= priority) & F.coalesce(reach >= F.col("last_word"), F.lit(False)))
    return spans.withColumn("_covered", covered).where(~F.col("_covered")).select("doc_id", "label", "certainty", "first_word", "last_word")


def find_statements(documents: DataFrame) -> DataFrame:
    """Places of the fixed statements in every document: doc_id, n_words, n_base, first_word, last_word, base_labels."""
    maybe = spoken_of(F.col("text"))
    line = F.concat(F.lit(" "), F.array_join(words_of(F.col("text")), " "), F.lit(" "))
    # Only texts that may hold a statement are rewritten; the others pass with their number of words.
    rows = documents.select("doc_id", word_count(F.col("text")).alias("n_words"), F.when(maybe, line).alias("_line"))
    for label, words in STATEMENTS:
        rows = rows.withColumn(f"_{label}", F.split("_line", f" {words}(?= )"))

    def spaces(piece: Column) -> Column:
        return (F.length(piece) - F.length(F.replace(piece, F.lit(" "), F.lit("")))).cast("long")

    counts, firsts, lasts, labels = [], [], [], []
    for label, words in STATEMENTS:
        gaps = F.col(f"`_{label}`")
        n = F.coalesce(F.size(gaps) - 1, F.lit(0)).cast("long")
        n = F.greatest(n, F.lit(0))
        counts.append(n)
        firsts.append(F.when(n > 0, spaces(F.get(gaps, F.lit(0)))))
        lasts.append(F.when(n > 0, F.col("n_words") - spaces(F.element_at(gaps, -1)) + 1 - len(words.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    return rows.select(
        "doc_id",
        "n_words",
        sum(counts[1:], counts[0]).alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base_labels"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    detected = detect_licenses(documents).groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("certainty").alias("certainty"))
    merged = F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>")))
    return find_statements(documents).join(detected, "doc_id", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(merged), ",").alias("labels"),
        F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("certainty", F.lit(0.0))).alias("score"),
    )
