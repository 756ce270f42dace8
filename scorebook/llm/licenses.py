"""Detect each file's license from its own notice, or the nearest license file up the tree."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import filterfalse, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.batches import sanitize_text
from scorebook.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from scorebook.llm.skew import salted_join
from scorebook.storage import materialize, materialize_with_metrics, scratch_scope

UNRECOGNISED = "NOASSERTION"

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+)?(\.(lesser|lib|\d))?(\.(txt|md|rst))?$"
)
LEGAL_TERMS_PATTERN = re.compile(
    r"(?i)licen[cs]e|copyright|rights reserved|permission|redistribut|public domain|cc0|cc.by"
)

# Stop words that appear in notices regardless of the license.
BOILERPLATE_WORDS = frozenset(
    """a an and available code distributed file identifier is licensed made of program project
    provided published released software spdx terms the this under v version work""".split()
)

MAX_CACHED_CHARACTERS = 2000

MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, min_similarity: float = 0.6
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``license_path`` to ``files`` and drop ``text``.

    A notice anywhere in a file's own text takes precedence. A file without one inherits from the
    license file in the nearest directory of its ``path``; ``license_path`` identifies the source
    file. A license file that matches no template yields ``NOASSERTION`` and overrides licenses in
    parent directories. If a directory has several, the highest similarity wins, with ties broken
    by path. ``templates`` holds (license, text) pairs and is sent to every task.

    Every line, sentence and paragraph that can reach ``min_similarity`` is scored. An incidental
    mention of a license name, as in "She studied at MIT", counts only in a license file.

    All three columns are null if no license is found. A null text has no notice, and a null path
    inherits nothing. Duplicate rows are preserved. Input columns with those names are replaced.
    """

    @F.arrow_udf("license string, similarity double")
    def match_license(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = TemplateMatcher(templates, min_similarity)
        for texts, license_file_flags in columns:
            matches = map(
                matcher.match,
                (text.as_py() for text in texts),
                license_file_flags.to_pylist(),
            )
            yield pa.array([match or (None, None) for match in matches], MATCH_TYPE)

    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.try_element_at(path_parts, F.lit(-1)).rlike(
        LICENSE_FILE_PATTERN
    )
    file_match = match_license(sanitize_text(), is_license_file).withField(
        "license_path", F.col("path")
    )
    passthrough_columns = F.struct("*").dropFields(
        "text", "license", "similarity", "license_path"
    )
    with scratch_scope() as keep:
        scanned = materialize(
            files.select(
                passthrough_columns.alias("file"),
                F.regexp_replace(F.array_join(path_parts, "/"), "/?[^/]*$", "").alias(
                    "directory"
                ),
                is_license_file.alias("declares"),
                file_match.alias("own"),
            )
        )
        directory_licenses, metrics = materialize_with_metrics(
            _resolve_directory_licenses(scanned), rows=F.count("*")
        )
        joined = salted_join(
            scanned,
            directory_licenses,
            "directory",
            "file.path",
            "left",
            metrics["rows"],
        )
        unrecognised = F.col("own").withField("license", F.lit(UNRECOGNISED))
        resolved_license = (
            F.when(F.col("own.license").isNotNull(), F.col("own"))
            .when(F.col("declares"), unrecognised)
            .otherwise(F.col("declared"))
        )
        return keep(
            joined.withColumn("verdict", resolved_license).select("file.*", "verdict.*")
        )


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve each directory's ``declared`` license by joining its ancestors to license files."""
    file_match = F.col("own").withField(
        "license", F.coalesce("own.license", F.lit(UNRECOGNISED))
    )
    precedence = F.struct(
        -F.coalesce("own.similarity", F.lit(0.0)), "file.path", "own.license"
    )
    grouped_license_files = scanned.filter("declares").groupBy(
        F.col("directory").alias("ancestor")
    )
    declared_licenses = grouped_license_files.agg(
        F.min_by(file_match, precedence).alias("declared")
    )

    directories = scanned.select("directory").distinct()
    ancestors = directories.withColumn(
        "ancestor", F.explode(_ancestor_directories(F.col("directory")))
    )
    ancestor_licenses = salted_join(
        ancestors, declared_licenses, "ancestor", "directory"
    )
    nearest_license = F.max_by("declared", F.length("ancestor"))
    return ancestor_licenses.groupBy("directory").agg(nearest_license.alias("declared"))


def _ancestor_directories(directory: Column) -> Column:
    """Return every path prefix from the root (the empty string) to ``directory``, inclusive."""
    depths = F.sequence(F.lit(0), F.regexp_count(directory, F.lit("[^/]+")))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", directory, F.lit("/"), depth),
    )


class TemplateMatcher:
    """Match passages to templates by sparse TF-IDF cosine similarity over unigrams and bigrams.

    The IDF is computed over licenses. Out-of-vocabulary terms get the same minimum weight as terms
    common to all licenses, so that names and years in a notice do not prevent a match.
    """

    def __init__(self, templates: Templates, min_similarity: float) -> None:
        # Add each license identifier as a template, to match tags and one-line notices.
        license_names = sorted({name for name, _ in templates})
        templates = [
            *templates,
            *((name, name) for name in license_names if name != ALL_RIGHTS_RESERVED),
        ]
        license_terms = {
            (name, term) for name, text in templates for term in _extract_terms(text)
        }
        document_frequencies = Counter(term for _, term in license_terms)
        self._idf = {
            term: 1 + math.log(len(license_names) / count)
            for term, count in document_frequencies.items()
        }
        self._names = [name for name, _ in templates]
        self._lengths: list[float] = []
        self._postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for template_index, (_, text) in enumerate(templates):
            vector = self._vector(text)
            self._lengths.append(math.hypot(*vector.values()))
            for term, weight in vector.items():
                self._postings[term].append(
                    (template_index, weight / self._lengths[template_index])
                )
        self._min_similarity = min_similarity
        self._vocabularies = [frozenset(_words(text)) for _, text in templates]
        self._terms_from: dict[str, list[tuple[str, str]]] = defaultdict(list)
        for term in self._postings:
            self._terms_from[term.split()[0]].append((term, term.split()[-1]))
        self._known = frozenset(self._terms_from)
        self._remembered_ceiling = lru_cache(2**14)(self._ceiling)
        self._remembered = lru_cache(2**14)(self._closest)

    def match(
        self, text: str, is_license_file: bool = False
    ) -> tuple[str, float] | None:
        """Return the license and cosine similarity of the top-ranked notice, or None.

        License texts often mention other licenses, so long templates rank above short ones, and
        any license grant ranks above a bare "All rights reserved".
        """
        if not (is_license_file or self._can_match(text)):
            return None
        matches = []
        for passage in self._passages(text) | ({text} if is_license_file else set()):
            find_closest = (
                self._remembered
                if len(passage) < MAX_CACHED_CHARACTERS
                else self._closest
            )
            cosine, template_index = find_closest(passage)
            if cosine < self._min_similarity:
                continue
            if is_license_file or self._is_notice(passage, template_index, text):
                name = self._names[template_index]
                matches.append(
                    (
                        name != ALL_RIGHTS_RESERVED,
                        cosine * self._lengths[template_index],
                        name,
                        cosine,
                    )
                )
        return max(matches)[2:] if matches else None

    def _ceiling(self, words: frozenset[str]) -> float:
        """Return an upper bound on the similarity of a passage with these in-vocabulary words.

        The cosine is at most the norm of the unit template vector restricted to the shared terms.
        """
        squared_norms = [0.0] * len(self._names)
        shared_terms = (
            term
            for word in words
            for term, last_word in self._terms_from[word]
            if last_word in words
        )
        for term in shared_terms:
            for template_index, weight in self._postings[term]:
                squared_norms[template_index] += weight * weight
        return math.sqrt(max(squared_norms, default=0.0))

    def _can_match(self, passage: str) -> bool:
        # Alphabetic tokens are already words, so only the rest need the slower regex tokenizer.
        tokens = _normalize_text(passage).split()
        retokenized = _words(" ".join(filterfalse(str.isalpha, tokens)))
        known_words = self._known.intersection(tokens + retokenized)
        return self._remembered_ceiling(known_words) >= self._min_similarity - 1e-9

    def _passages(self, text: str) -> set[str]:
        """Return candidate sentences and paragraphs, plus spans for multi-paragraph notices.

        One span covers the candidate paragraphs, and another the paragraphs with legal terms.
        """
        paragraphs = re.split(r"\n[^\w\n]*\n", text)
        candidate_indices = [
            i for i, paragraph in enumerate(paragraphs) if self._can_match(paragraph)
        ]
        passages = {paragraphs[i] for i in candidate_indices}
        for paragraph in list(passages):
            sentences = re.split(r"\n|(?<=[.!?]) +(?=[A-Z])", paragraph)
            passages.update(filter(self._can_match, sentences))
        legal_indices = [
            i
            for i, paragraph in enumerate(paragraphs)
            if LEGAL_TERMS_PATTERN.search(paragraph)
        ]
        return passages | {
            "\n".join(paragraphs[indices[0] : indices[-1] + 1])
            for indices in (candidate_indices, legal_indices)
            if indices
        }

    def _is_notice(self, passage: str, template_index: int, text: str) -> bool:
        """Check that a match is not a false positive such as "Komm mit" (MIT) or "[0, 1]" (CC0).

        A passage with no legal terms that shares only identifier words with the template must use
        a grant phrase such as "under MIT", include the identifier with its version, or be the
        identifier on a line of its own in ``text``.
        """
        name = self._names[template_index]
        words = _words(passage)
        identifier_words = _words(name)
        shared_words = self._vocabularies[template_index].intersection(words)
        if (
            not identifier_words
            or shared_words.difference(identifier_words)
            or LEGAL_TERMS_PATTERN.search(passage)
        ):
            return True
        grant_pattern = rf"(?i)\b(under|terms\W+of|spdx)\W+(the\W+)?(gnu\W+)?{re.escape(identifier_words[0])}"
        if re.search(grant_pattern, passage):
            return True
        if len(identifier_words) > 1:
            return shared_words == set(identifier_words)
        standalone_pattern = rf"(?m)^[^\w\n]*{re.escape(name)}[^\w\n!?]*$"
        return words == identifier_words and bool(re.search(standalone_pattern, text))

    def _closest(self, passage: str) -> tuple[float, int]:
        vector = self._vector(passage)
        dot_products = [0.0] * len(self._names)
        for term, weight in vector.items():
            for template_index, template_weight in self._postings.get(term, ()):
                dot_products[template_index] += weight * template_weight
        best = max(dot_products)
        return best and min(
            best / math.hypot(*vector.values()), 1.0
        ), dot_products.index(best)

    def _vector(self, text: str) -> dict[str, float]:
        counts = Counter(_extract_terms(text))
        return {
            term: (1 + math.log(n)) * self._idf.get(term, 1.0)
            for term, n in counts.items()
        }


def _normalize_text(text: str) -> str:
    return text.lower().replace("licence", "license")


def _words(text: str) -> list[str]:
    # Normalize versions so that v3, 3 and 3.0 produce the same token.
    normalized = re.sub(r"v(?=\d)|\.(?<=\d\.)0\b", " ", _normalize_text(text))
    words = re.findall(r"\d+(?:\.\d+)?|[^\W\d_]+", normalized)
    return [word for word in words if word not in BOILERPLATE_WORDS]


def _extract_terms(text: str) -> list[str]:
    words = _words(text)
    return [*words, *map(" ".join, pairwise(words))]
