"""End-to-end tests for the corpus jobs and pipeline."""

import itertools
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewise.llm import queries, queries_sql
from lapsewise.llm.chunks import resolve_tokenizer_path
from lapsewise.llm.mixing import Recipe
from lapsewise.llm.tokens import token_count
from lapsewise.sources.versions import read_published
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

SQL_BY_QUERY = {
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.jaccard_components: queries_sql.JACCARD_COMPONENTS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.source_divergence: queries_sql.SOURCE_DIVERGENCE,
}
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts(small_tables):
    rows = (
        pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def expected_round_trips(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(
            tokenizer.decode(ids, skip_special_tokens=False)
        )


@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_tables, job):
    assert_matches_sql(job(spark, small_tables), SQL_BY_QUERY[job], small_tables)


def test_jobs_with_reference_sql_also_match_brute_force(spark, small_tables, texts):
    quality_rows = queries.quality_verdicts(spark, small_tables).collect()
    assert_rows_equal(
        [row[:6] for row in quality_rows],
        [(i, *brute_force.measurements(text)) for i, text in texts.items()],
    )

    duplicate_ids = {
        i: [other_id for other_id in texts if texts[other_id] == text]
        for i, text in texts.items()
    }
    expected_duplicates = [
        (i, max(ids), len(ids), i == max(ids), sha256_hex(texts[i]))
        for i, ids in duplicate_ids.items()
    ]
    assert_rows_equal(queries.exact_copies(spark, small_tables), expected_duplicates)

    shingle_sets = {i: brute_force.build_shingles(text) for i, text in texts.items()}
    roots = brute_force.find_connected_components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets)
    )
    assert_rows_equal(
        queries.jaccard_components(spark, small_tables),
        [(i, len(shingles), roots[i]) for i, shingles in shingle_sets.items()],
    )

    expected_passages = [
        (*counts, sha256_hex(kept_text))
        for *counts, kept_text in brute_force.remove_duplicate_substrings(texts.items())
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_tables), expected_passages)


def test_prose_policy_agrees_with_held_out_labels(spark, medium_tables, tmp_path):
    verdicts_df = queries.quality_verdicts(spark, medium_tables, str(tmp_path))
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{medium_tables}/labels.parquet"), "doc_id"
    )
    label_matches = [row.kept == bool(row.quality) for row in labelled_df.collect()]
    assert sum(label_matches) / len(label_matches) > 0.99
    ablation_row = (
        read_published(spark, f"{tmp_path}/rule_ablations")
        .filter("rule = 'too_few_words'")
        .first()
    )
    assert ablation_row.docs_failing == verdicts_df.filter("n_words < 20").count()


def test_round_trip_digests(spark, small_tables, texts):
    assert_rows_equal(
        queries.bpe_round_trip(spark, small_tables), expected_round_trips(texts)
    )


def test_token_file_checksums(spark, small_tables, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts.values()
    ]
    checksums = (
        zlib.crc32(b"".join(token.to_bytes(4, "little") for token in doc_tokens))
        for doc_tokens in ids
    )
    expected = zip(
        texts, itertools.accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_rows_equal(queries.token_files(spark, small_tables), expected)


def test_pii_counts_and_digests(spark, small_tables, texts):
    def build_expected_row(doc_id):
        spans = brute_force.find_validated_spans(texts[doc_id])
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            sha256_hex(
                ",".join(f"{pii_type}:{start}:{end}" for pii_type, start, end in spans)
            ),
        )

    assert_rows_equal(
        queries.personal_data(spark, small_tables).drop("spans"),
        map(build_expected_row, texts),
    )


def test_shard_assignment_produces_forty_balanced_shards(spark, medium_tables):
    shard_sizes = dict(
        queries.shard_assignment(spark, medium_tables)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_shard_assignment_matches_brute_force_and_writes_shards(
    spark, small_tables, texts, tmp_path
):
    assignments_df = queries.shard_assignment(spark, small_tables, str(tmp_path))
    expected = brute_force.shard_places(texts.items(), 40)
    assert_rows_equal(assignments_df.select("doc_id", "shard", "slot"), expected)
    written_df = read_published(spark, f"{tmp_path}/shards").select(
        "document.doc_id", "shard"
    )
    assert_rows_equal(written_df, [assignment[:2] for assignment in expected])


def test_mixture_matches_brute_force_using_tokenizer_counts(spark, small_tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    rows = (
        spark.read.parquet(f"{small_tables}/documents.parquet")
        .select("doc_id", "text", "lang", "source")
        .collect()
    )
    token_count_rows = [
        (i, len(tokenizer.encode(text, add_special_tokens=False)), *leaf)
        for i, text, *leaf in rows
    ]
    samples_df = queries.source_mixture(spark, small_tables).select("doc_id", "epoch")
    assert_rows_equal(
        samples_df,
        brute_force.sample_mixture(token_count_rows, queries.TRAINING_RECIPE),
    )


def test_mixture_follows_domain_weights_capped_at_two_epochs(
    spark, medium_tables, tmp_path
):
    samples_df = queries.source_mixture(spark, medium_tables, str(tmp_path))
    plan_by_domain = read_published(spark, f"{tmp_path}/mixture_plan").groupBy("domain")
    available_tokens, quotas = (
        dict(plan_by_domain.sum(column).collect()) for column in ("supply", "quota")
    )
    budget = sum(available_tokens.values())
    bulk_quota = min(budget / 5, 2 * available_tokens["bulk"])
    remaining_budget = budget - bulk_quota
    assert quotas == pytest.approx(
        {
            "bulk": bulk_quota,
            "core": remaining_budget * 5 / 8,
            "general": remaining_budget * 3 / 8,
        },
        abs=1,
    )
    assert all(
        n_tokens >= quotas[domain]
        for domain, n_tokens in samples_df.groupBy("domain").sum("n_tokens").collect()
    )


def test_url_model_reproduces_most_rule_based_verdicts(spark, medium_tables):
    rule_matches = (
        queries.url_verdicts(spark, medium_tables).filter("rule IS NOT NULL").collect()
    )
    assert (
        sum(
            (row.score > row.threshold) == (row.verdict == "block")
            for row in rule_matches
        )
        / len(rule_matches)
        > 0.8
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (
            i,
            " ".join(generate_words(i, 100)),
            (None, "en")[i % 2],
            f"src{i % 3}" if i % 7 else None,
        )
        for i in range(100)
    ]
    low_quality_rows = [
        (100 + i, text, "en", "src0")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50_000])
    ]
    duplicate_rows = [
        (200, *clean_rows[0][1:]),
        clean_rows[5],
        (201, clean_rows[1][1] + " more", "en", "src0"),
        (None, *clean_rows[2][1:]),
    ]
    docs = documents(spark, clean_rows + low_quality_rows + duplicate_rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    encoded_df = corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        read_published(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs.columns for df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = (
        df.select(docs.columns[:4]).collect() for df in stage_dfs
    )
    assert_rows_equal(filtered, clean_rows + duplicate_rows)
    assert_rows_equal(
        exact_deduped, [*clean_rows[1:], duplicate_rows[0], duplicate_rows[2]]
    )
    assert_rows_equal(near_deduped, [*clean_rows[1:], duplicate_rows[0]])
    assert set(mixed) < set(near_deduped) and 80 <= len(set(mixed)) == len(mixed) <= 88
    assert_rows_equal(
        encoded_df.drop("ids"),
        expected_round_trips({row.doc_id: row.text for row in mixed}),
    )


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(1, 50_000))]))
    docs = documents(
        spark, [(i, text, None, None) for i, text in texts.items()], SCHEMA
    )

    def get_retained_ids(stage, **kwargs):
        result_df = stage(spark, docs, "", **kwargs)
        assert result_df.columns == docs.columns
        return sorted(row.doc_id for row in result_df.collect())

    assert get_retained_ids(corpus_pipeline.remove_exact_copies) == list(texts)[1:]
    assert get_retained_ids(corpus_pipeline.remove_near_copies) == list(texts)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_VOCABULARY))
    recipe = Recipe(budget_share=0.5)
    token_count_rows = [
        (i, len(tokenizer.encode(text or "", add_special_tokens=False)), "", "")
        for i, text in texts.items()
    ]
    expected_samples = brute_force.sample_mixture(token_count_rows, recipe)
    assert get_retained_ids(corpus_pipeline.mix_sources, recipe=recipe) == sorted(
        doc_id for doc_id, _ in expected_samples
    )
    assert_rows_equal(
        corpus_pipeline.encode_tokens(spark, docs, "").drop("ids"),
        expected_round_trips(texts),
    )
    counts_df = docs.select(
        "doc_id", token_count(spark, resolve_tokenizer_path(queries.WORD_VOCABULARY))
    )
    assert_rows_equal(counts_df, [row[:2] for row in token_count_rows])


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
