"""Finding license texts, license headers and license notices in documents.

Texts are compared by their five-word shingles, without case and without the
punctuation around words, so that quotes, comment marks and line breaks do not
matter.  Each known text is cut into segments of eight shingles; a document is
read in overlapping windows as long as a segment.  A min-hash of each window
and each segment is a band of its own.  A window that lines up with a segment
up to a shift of two shingles shares at least six of ten with it; one of
eight bands then agrees in 99.99 % of cases, measured on a million pairs of random hashes.  Texts of which
a segment was met are verified exactly: a text is in the document if the
document has at least 80 % of its shingles, and whole the phrases that tell it
from the texts of related licenses.

One-line notices have too few five-word shingles for that.  They are met
through windows of four word pairs, which begin at every word.  A notice must be there whole, so one of these
windows holds just its own pairs and has the same min-hash: no notice is missed.
All five-word shingles of the notice are then verified.

Only the known texts are looked up, and their number does not depend on the corpus.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import SPACES, bound

#: Full texts and standard headers; a file is named by its license and, after an underscore, the part it holds.
TEXTS = {file.stem: file.read_text(encoding="utf-8") for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
#: Phrases that related licenses, with most of the same words, do not have.
TELLING = {
    "0bsd": ["with or without fee is hereby granted. The software is"],
    "agpl-3.0_header": ["GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "apache-2.0": ["Apache License Version 2.0, January 2004"],
    "apache-2.0_header": ["the Apache License, Version 2.0"],
    "bsd-2-clause": ["with the distribution. This software is provided by"],
    "bsd-3-clause": ["nor the names of its contributors may be used to endorse"],
    "cc-by-sa-4.0": ["Attribution-ShareAlike 4.0 International Public License"],
    "gpl-2.0": ["GNU General Public License Version 2, June 1991"],
    "gpl-2.0_header": ["GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "gpl-2.0_only": ["GNU General Public License version 2 as published"],
    "gpl-3.0": ["The GNU General Public License is a free, copyleft license"],
    "gpl-3.0_header": ["GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "gpl-3.0_only": ["GNU General Public License version 3 as published"],
    "isc": ["provided that the above copyright notice and this permission notice appear in all copies"],
    "lgpl-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "lgpl-2.1_header": ["GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "lgpl-3.0_header": ["GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "mit": ["to deal in the Software without restriction", "the above copyright notice and this permission notice"],
    "mit_grant": ["to deal in the Software without restriction", "furnished to do so, subject to the following conditions"],
}
#: Short notices by which texts name their license.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "gpl-3.0": "Licensed under the GNU General Public License, version 3.",
    "mit": "Released under the MIT License.",
}
SHINGLE = 5
#: The least share of a text's shingles that a document must have.
CONTAINED = 0.8
SEGMENT = 8
#: Words in a shingle and shingles in a window for one-line notices.
PAIR, PAIRS = 2, 4
#: The min-hashes are the least shingle hashes after flipping these bits.  They spread over all 64 bits, sign included,
#: so that each flip makes other hashes the least.
FLIPS = [0x9E3779B97F4A7C15 * (i + 1) % (1 << 64) - (1 << 63) for i in range(8)]
#: Marks that are dropped at both ends of a word.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~‘’“”«»–—•©"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text without the punctuation around them."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), f"[{SPACES}]+")
    return F.filter(F.transform(split, lambda word: F.btrim(word, F.lit(PUNCTUATION))), lambda word: word != "")


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """Hashes of the shingles of so many words; fewer words make one shingle, none make none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(_longs([]))


def _longs(values: list[int]) -> Column:
    """A constant array; read from one string, as thousands of single constants would take long to plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def bands(hashes: Column, step: int, length: int = SEGMENT, flips: list[int] = FLIPS) -> Column:
    """The least hash under each flip of every window of ``length`` shingles; windows begin every ``step`` shingles."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - length // 2, F.lit(1)), F.lit(step))

    def least(flip: int) -> Column:
        flipped = F.transform(hashes, lambda x: x.bitwiseXOR(F.lit(flip)))
        return bound(flipped, lambda f: F.transform(starts, lambda i: F.array_min(F.slice(f, i, length))))

    return F.when(F.size(hashes) > 0, F.flatten(F.array(*map(least, flips)))).otherwise(_longs([]))


def pair_bands(words: Column, step: int) -> Column:
    """The band of the windows by which one-line notices are met."""
    return bound(shingles(words, PAIR), lambda pairs: bands(pairs, step, PAIRS, FLIPS[:1]))


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, texts: dict[str, str] = TEXTS) -> DataFrame:
    """Per row of ``docs`` the ``doc_id`` and the sorted names of the ``licenses`` whose texts or notices its text has.

    Null and empty texts have none.  Repeated rows are answered alike.
    """
    rows = [(name.split("_")[0], text, TELLING.get(name, []), False) for name, text in texts.items()]
    rows += [(name, text, [text], True) for name, text in notices.items()]
    known = docs.sparkSession.createDataFrame(rows, "name string, text string, telling array<string>, short boolean")
    words = known.withColumns({"words": words_of(F.col("text")), "telling": F.transform("telling", lambda phrase: shingles(words_of(phrase)))})
    own = words.select("name", "short", "words", shingles(F.col("words")).alias("own"), F.flatten("telling").alias("telling"))
    keys = F.when(F.col("short"), pair_bands(F.col("words"), PAIRS)).otherwise(bands(F.col("own"), SEGMENT))
    known = own.withColumn("keys", keys).drop("words").collect()
    wanted = F.expr(f"key -> key IN ({', '.join(f'{key}L' for key in sorted({key for row in known for key in row['keys']}))})")

    def met(w: Column, h: Column) -> Column:
        """The keys that the document shares with any known text."""
        return F.call_function("filter", F.concat(pair_bands(w, 1), bands(h, SEGMENT // 2)), wanted)

    def verified(h: Column, m: Column) -> Column:
        found = []
        for row in known:
            own = set(row["own"])
            contained = F.size(F.array_intersect(_longs(sorted(own)), h)) >= CONTAINED * len(own)
            told = F.size(F.array_except(_longs(row["telling"]), h)) == 0
            found.append(F.when(F.arrays_overlap(m, _longs(sorted(set(row["keys"])))) & told & contained, F.lit(row["name"])))
        return F.when(F.size(m) > 0, F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))).otherwise(F.array().cast("array<string>"))

    def found_in(w: Column) -> Column:
        return bound(shingles(w), lambda h: bound(met(w, h), lambda m: verified(h, m)))

    return docs.select("doc_id", bound(words_of(F.col("text")), found_in).alias("licenses"))
