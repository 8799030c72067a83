"""License scans: ordered signature rules find which licenses a text states.

A rule is a regular expression over the text's words with keywords: beginnings
of words, one of which the text must contain before the expression is tried. One
pass over the words finds the keywords of all rules. Rules come in tiers: an
identifier tag beats the sentence that grants a license, that beats words that
a license text itself uses, and those beat the bare name. A detection inside
the interval of one from a better tier, or of a longer one of its own tier, is
dropped, so "cc by" inside "cc by nc" says nothing.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case. A NULL text is empty: no words, no labels, score 0. Every row is
read by itself: repeated rows give repeated results, an empty table an empty one.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.license_names import OTHER_NAMES, OTHER_SENTENCES
from tideway.llm.text import let, prefixes, read_documents, spans

_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose places are always reported, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label -> (the name as it is written, keywords parted by "|"). V stands for an optional "version" or "v".
NAMES = {
    "mit": ("(?:mit|expat|x11) licen[sc]e", "licen"),
    "apache-1": ("apache(?: software)? licen[sc]e V1(?: 0)?", "apache"),
    "apache-2": ("apache(?: software)?(?: licen[sc]e)? V2(?: 0)?", "apache"),
    "bsd-2-clause": ("(?:bsd 2 clause|simplified bsd|freebsd)(?: licen[sc]e)?", "bsd|freebsd"),
    "bsd-3-clause": ("(?:bsd 3 clause|(?:new|revised|modified) bsd)(?: licen[sc]e)?", "bsd"),
    "bsd": ("bsd(?: style)? licen[sc]e", "bsd"),
    "isc": ("isc licen[sc]e", "isc"),
    "zlib": ("zlib(?: libpng)? licen[sc]e", "zlib"),
    "gpl-2": ("(?:gnu )?(?:gpl|general public licen[sc]e) ?V2(?: 0)?", "gpl|general"),
    "gpl-3": ("(?:gnu )?(?:gpl|general public licen[sc]e) ?V3(?: 0)?", "gpl|general"),
    "gpl": ("(?:gnu gpl|gnu general public licen[sc]e|gpl licen[sc]e)", "gpl|general"),
    "lgpl-2.1": ("(?:gnu )?(?:lgpl|lesser general public licen[sc]e) ?V2(?: [01])?", "lgpl|lesser"),
    "lgpl-3": ("(?:gnu )?(?:lgpl|lesser general public licen[sc]e) ?V3(?: 0)?", "lgpl|lesser"),
    "agpl-3": ("(?:gnu )?(?:agpl|affero general public licen[sc]e) ?V3(?: 0)?", "agpl|affero"),
    "gfdl": ("(?:gfdl|gnu free documentation licen[sc]e)", "gfdl|documentation"),
    "mpl-1.1": ("(?:mpl|mozilla public licen[sc]e) ?V1(?: 1)?", "mpl|mozilla"),
    "mpl-2": ("(?:mpl|mozilla public licen[sc]e) ?V2(?: 0)?", "mpl|mozilla"),
    "epl-1": ("(?:epl|eclipse public licen[sc]e) ?V1(?: 0)?", "epl|eclipse"),
    "epl-2": ("(?:epl|eclipse public licen[sc]e) ?V2(?: 0)?", "epl|eclipse"),
    "cddl": ("(?:cddl|common development and distribution licen[sc]e)", "cddl|common"),
    "eupl": ("(?:eupl|european union public licen[sc]e)", "eupl|european"),
    "artistic-2": ("artistic licen[sc]e V2(?: 0)?", "artistic"),
    "artistic": ("artistic licen[sc]e", "artistic"),
    "boost": ("boost software licen[sc]e", "boost"),
    "unlicense": ("the unlicen[sc]e", "unlicen"),
    "wtfpl": ("(?:wtfpl|do what the fuck you want to public licen[sc]e)", "wtfpl|fuck"),
    "python": ("python software foundation licen[sc]e|psf licen[sc]e", "python|psf"),
    "php": ("php licen[sc]e", "php"),
    "ruby": ("ruby licen[sc]e", "ruby"),
    "ofl": ("(?:sil )?open font licen[sc]e", "font"),
    "postgresql": ("postgresql licen[sc]e", "postgresql"),
    "openssl": ("openssl licen[sc]e", "openssl"),
    "odbl": ("(?:odbl|open database licen[sc]e)", "odbl|database"),
    "odc-by": ("(?:odc by|open data commons attribution licen[sc]e)", "odc|commons"),
    "pddl": ("(?:pddl|public domain dedication and licen[sc]e)", "pddl|domain"),
    "ogl": ("open government licen[sc]e", "government"),
    "cc0": ("(?:cc ?0|cc zero|creative commons zero)", "cc|zero"),
    "public-domain": ("(?:in|into|to) the public domain", "domain"),
    "proprietary": ("all rights reserved", "reserved"),
}
#: Creative Commons variants: label ending -> (short form, long form).
COMMONS = {
    "by": ("by", "attribution"),
    "by-sa": ("by sa", "attribution share ?alike"),
    "by-nd": ("by nd", "attribution no ?deriv(?:ative)?s?"),
    "by-nc": ("by nc", "attribution non ?commercial"),
    "by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
}
#: Sentences that occur only in the text of a license: (label, words, keywords).
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("mit", "the software is provided as is without warranty of any kind express or implied", "warranty"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("bsd-3-clause", "neither the name of .{1,80}? nor the names of its contributors may be used", "neither"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("zlib", "this software is provided as is without any express or implied warranty", "warranty"),
    ("apache-2", "you may not use this file except in compliance with the license", "compliance"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public", "redistribute"),
    ("lgpl", "under the terms of the gnu lesser general public", "lesser"),
    ("agpl", "under the terms of the gnu affero general public", "affero"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public", "form"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining", "hereby"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("cc0", "waives all copyright and related rights", "waives"),
    ("public-domain", "this work is free of known copyright restrictions", "copyright"),
    ("proprietary", "no part of this (?:publication|work|document) may be reproduced", "reproduced"),
    ("proprietary", "unauthori[sz]ed (?:copying|use|distribution|reproduction)", "unauthori"),
    ("proprietary", "proprietary and confidential", "proprietary"),
]
#: tier -> (how a name stands there, score)
TIERS = {
    1: ("spdx license identifier NAME(?: only| or later)?", 1.0),
    2: ("(?:licen[sc]ed|released|distributed|available|published|provided|shared) (?:[^ ]+ ){0,4}?(?:under|by) (?:the )?(?:terms of (?:the )?)?(?:gnu )?NAME", 0.95),
    4: ("NAME", 0.7),
}
_SENTENCE_SCORE = 0.9


def _spelled(words: str) -> str:
    """A name with its short signs L and V written out."""
    return words.replace("L", "licen[sc]e").replace("V", "(?:version |v )?v?")


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """All rules as (label, pattern, keywords, tier, score), best tier first; patterns match whole words."""
    names = [*((label, name, key) for label, (name, key) in NAMES.items()), *OTHER_NAMES]
    names = [(label, _spelled(name), key) for label, name, key in names]
    for ending, (short, long) in COMMONS.items():
        names += [(f"cc-{ending}", f"cc {short}", "cc"), (f"cc-{ending}", f"creative commons {long}", "commons")]
    named = [(label, how.replace("NAME", f"(?:{name})"), key, tier, score)
             for (tier, (how, score)), (label, name, key) in product(TIERS.items(), names)]
    rules = named + [(label, sentence, key, 3, _SENTENCE_SCORE) for label, sentence, key in SENTENCES]
    rules += [(label, _spelled(sentence), key, 3, _SENTENCE_SCORE) for label, sentence, key in OTHER_SENTENCES]
    return sorted(((a, f" (?:{b})(?= )", c, d, e) for a, b, c, d, e in rules), key=lambda r: (r[3], r[0], r[1]))


def _word_line(text: Column) -> Column:
    """The words in lower case, one space around each."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), _BREAK, " "), upper, upper.lower())


def _keywords() -> dict[str, str]:
    """Each keyword of the rules, and the first word of each phrase, with the shortest keyword that it begins with.

    A word begins with at most one of the shortest ones, so a single search for them misses none.
    """
    every = {k for rule in signature_rules() for k in rule[2].split("|")} | {p.split()[0] for p in PHRASES}
    return {k: min((short for short in every if k.startswith(short)), key=len) for k in every}


def _search(keywords: set[str]) -> str:
    """A pattern for words that begin with a keyword, grouped by first letter so that most words fail early."""
    letters = groupby(sorted(keywords), key=lambda k: k[0])
    return " (?:" + "|".join(f"{a}(?:{'|'.join(k[1:] for k in same)})" for a, same in letters) + ")"


def _detections(line: Column, seen: Column) -> Column:
    """What the rules with a keyword in `seen` find, without what a better or longer detection contains."""
    short = _keywords()
    rules = F.array(*[
        F.struct(
            F.lit(a).alias("label"), F.lit(b).alias("pattern"), F.array(*[F.lit(f" {short[k]}") for k in c.split("|")]).alias("keywords"),
            F.lit(d).alias("tier"), F.lit(e).alias("score"),
        )
        for a, b, c, d, e in signature_rules()
    ])

    def apply(rule: Column) -> Column:
        return F.transform(spans(line, rule["pattern"]), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), rule["tier"].alias("tier"), rule["label"].alias("label"), rule["score"].alias("score")
        ))

    def uncovered(found: Column) -> Column:
        # in this order, whatever contains a detection stands before it; the furthest end so far of each tier tells whether something does
        order = F.sort_array(F.transform(found, lambda d: F.struct(d["start"], (-d["end"]).alias("to"), d["tier"], d["label"], d["score"])))
        nothing = F.struct(F.lit(-1).alias("end"), F.lit(0).alias("from"))
        tiers = range(1, 5)

        def reach(d: Column) -> Column:
            here = F.struct((-d["to"]).alias("end"), (-d["start"]).alias("from"))
            return F.struct(*[F.when(d["tier"] == t, here).otherwise(nothing).alias(f"t{t}") for t in tiers])

        def further(a: Column, b: Column) -> Column:
            return F.struct(*[F.greatest(a[f"t{t}"], b[f"t{t}"]).alias(f"t{t}") for t in tiers])

        def stands(d: Column, seen: Column) -> Column:
            here = F.struct((-d["to"]).alias("end"), (-d["start"]).alias("from"))
            covered = [((d["tier"] > t) & (seen[f"t{t}"]["end"] >= -d["to"])) | ((d["tier"] == t) & (seen[f"t{t}"] > here)) for t in tiers]
            return F.struct(d["start"], (-d["to"]).alias("end"), d["tier"], d["label"], d["score"], (~reduce(Column.__or__, covered)).alias("kept"))

        def judge(sorted_: Column) -> Column:
            seen = prefixes(F.transform(sorted_, reach), F.struct(*[nothing.alias(f"t{t}") for t in tiers]), further)
            kept = F.filter(F.zip_with(sorted_, seen, stands), lambda d: d["kept"])
            return F.transform(kept, lambda d: F.struct(*[d[c] for c in ("start", "end", "tier", "label", "score")]))

        return F.when(F.size(found) < 2, found).otherwise(let(order, judge))

    tried = F.filter(rules, lambda r: F.arrays_overlap(r["keywords"], seen))
    return let(F.flatten(F.transform(tried, apply)), uncovered)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def scan_licenses(text: Column) -> Column:
    """Struct of `places` (label and word position of each listed phrase) and `detections` of the rules."""
    body = F.coalesce(text, F.lit(""))

    def scan(line: Column, seen: Column) -> Column:
        def places(phrase: str, label: str) -> Column:
            return F.transform(spans(line, f" {phrase}(?= )", _spaces), lambda s: F.struct(
                F.lit(label).alias("label"), s["start"].cast("long").alias("word")
            ))

        return F.struct(
            F.concat(*[places(p, label) for p, label in PHRASES.items()]).alias("places"), _detections(line, seen).alias("detections")
        )

    none = F.expr("""named_struct('places', cast(array() as array<struct<label:string,word:bigint>>), 'detections',
                     cast(array() as array<struct<start:int,end:int,tier:int,label:string,score:double>>))""")
    search = F.lit(_search(set(_keywords().values())))

    def search_first(line: Column) -> Column:
        return let(F.array_distinct(F.regexp_extract_all(line, search, F.lit(0))), lambda seen: F.when(F.size(seen) > 0, scan(line, seen)).otherwise(none))

    return let(_word_line(body), search_first)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document of the corpus states, and how surely."""
    docs = read_documents(spark, folder)
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long")

    def digest(scan: Column) -> Column:
        base = F.transform(scan["places"], lambda p: p["label"])
        words = F.transform(scan["places"], lambda p: p["word"])
        found = F.transform(scan["detections"], lambda d: d["label"])
        best = F.array_max(F.transform(scan["detections"], lambda d: d["score"]))
        joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
        return F.struct(
            F.size(base).cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
            joined(base).alias("base_labels"), joined(F.concat(base, found)).alias("labels"),
            F.coalesce(best, F.when(F.size(base) > 0, 0.9), F.lit(0.0)).alias("score"),
        )

    return docs.select("doc_id", n_words.alias("n_words"), let(scan_licenses(docs["text"]), digest).alias("scan")).select("doc_id", "n_words", "scan.*")
