"""Test all corpus jobs and the pipeline against DuckDB and brute force on sample, edge-case, duplicated and empty data."""

import hashlib
import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import build_edge_case_tables
from tests.support import assert_same_rows, run_sql
from tillguard.llm import jobs, jobs_sql
from tillguard.llm.toxicity import ToxicityModel
from tillguard.runtime import materialize

REPORTS = (
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.token_counts,
    jobs.license_scan,
    jobs.simhash_classes,
    jobs.source_mix,
    jobs.shard_manifest,
    jobs.secret_findings,
    jobs.benchmark_contamination,
)
PAGE_REPORTS = (jobs.url_verdicts, jobs.page_texts)
SQL_BY_JOB = {
    jobs.license_scan: jobs_sql.KEY_PHRASE_POSITIONS,
    jobs.quality_verdicts: jobs_sql.BASE_QUALITY,
    jobs.source_mix: jobs_sql.SOURCE_TARGETS,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
}


def stage_results(spark, folder: str) -> list[pa.Table]:
    results = [jobs.read_corpus(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return [df.toArrow() for df in results]


@dataclass
class Run:
    """Results of running all jobs concurrently on one input directory."""

    folder: str
    results: dict

    @classmethod
    def on(cls, spark, folder) -> "Run":
        with ThreadPoolExecutor(5) as pool:
            results = {stage_results: pool.submit(stage_results, spark, str(folder))}
            for job in (*REPORTS, *PAGE_REPORTS):
                results[job] = pool.submit(
                    lambda job=job: job(spark, str(folder)).toArrow()
                )
        return cls(str(folder), results)

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def result(self, job):
        return self.results[job].result()

    def beside_texts(self, job) -> pd.DataFrame:
        docs = self.table("documents").select(["doc_id", "text", "source"]).to_pandas()
        return docs.merge(self.result(job).to_pandas(), how="outer", validate="1:1")


def write_test_tables(tmp_path_factory, transform) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in build_edge_case_tables().items():
        pq.write_table(transform(table), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Run:
    return Run.on(spark, sample_dir)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> Run:
    return Run.on(spark, write_test_tables(tmp_path_factory, lambda table: table))


@pytest.fixture(scope="module")
def repeated(spark, tmp_path_factory) -> Run:
    """Run on three copies of each edge-case row (one with a null ID). Low limits force salted, non-broadcast joins."""

    def add_duplicates(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [
                table,
                table,
                table.set_column(0, table.field(0), pa.nulls(len(table), pa.int64())),
            ]
        )

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("tillguard.runtime.BROADCAST_ROWS", 3)
        monkeypatch.setattr("tillguard.operators.ordering.MIN_BLOCK_ROWS", 2)
        return Run.on(spark, write_test_tables(tmp_path_factory, add_duplicates))


@pytest.fixture(params=["sample", "odd"])
def run(request) -> Run:
    return request.getfixturevalue(request.param)


def plain_words(text: str | None) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "


def contains_benchmark_item(run: Run, texts) -> list[bool]:
    items = [
        item
        for item in map(plain_words, run.table("benchmark")["text"].to_pylist())
        if item.strip()
    ]
    return [any(item in words for item in items) for words in map(plain_words, texts)]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(run, job):
    expected = run_sql(SQL_BY_JOB[job], run.folder)
    assert_same_rows(run.result(job).select(expected.column_names), expected)


def test_token_counts_match_unchunked_tokenization(run):
    rows = run.beside_texts(jobs.token_counts)
    assert rows.n_tokens.tolist() == brute_force.token_counts(
        rows.text, brute_force.tokenizer_path()
    )
    assert rows.n_bytes.tolist() == [len((text or "").encode()) for text in rows.text]
    assert rows.over_limit.equals(rows.n_tokens > 512) and rows.n_chunks.max() > 1


def test_license_labels_include_base_labels(run):
    rows = run.beside_texts(jobs.license_scan)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in rows.itertuples()
    )
    assert rows.score.between(0, 1).all() and (rows.score > 0).equals(rows.labels != "")


def test_simhash_classes_match_all_pairs_comparison(run):
    rows = run.beside_texts(jobs.simhash_classes).sort_values("doc_id")
    fingerprints = list(map(brute_force.simhash, rows.text))
    assert rows.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert (
        rows.component_id.tolist()
        == rows.doc_id.to_numpy()[brute_force.hamming_classes(fingerprints, 2)].tolist()
    )


def test_source_mix_meets_targets_within_half_a_document(run):
    rows = run.beside_texts(jobs.source_mix)
    assert (
        rows.copies.between(0, 3).all() and ((rows.copies - rows.rate).abs() < 1).all()
    )
    for _, source_rows in rows.groupby("source", dropna=False):
        assert (
            abs(source_rows.taken.sum() - source_rows.target.iloc[0])
            <= source_rows["size"].max() / 2 + 0.1
        )


def test_source_mix_meets_sample_targets_within_two_percent(sample):
    by_source = sample.beside_texts(jobs.source_mix).groupby("source")
    assert by_source.taken.sum().values == pytest.approx(
        by_source.target.first().values, rel=0.02
    )


def test_shards_are_complete_contiguous_and_colocate_duplicates(run):
    rows = run.beside_texts(jobs.shard_manifest)
    encoded = [(text or "").encode() for text in rows.text]
    assert rows["size"].tolist() == [len(data) + 16 for data in encoded]
    assert rows.text_crc32.tolist() == list(map(zlib.crc32, encoded))
    assert (
        set(rows.shard) == set(range(40))
        and rows.groupby("text", dropna=False).shard.nunique().max() == 1
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    max_group_size = rows.groupby("text", dropna=False)["size"].sum().max()
    assert (
        rows.groupby("shard")["size"].sum().max()
        <= rows["size"].sum() / 40 + max_group_size
    )


def test_secret_digests_match_reference_patterns(run):
    for row in run.beside_texts(jobs.secret_findings).itertuples():
        spans = brute_force.find_secrets(row.text)
        counts = Counter(span.split(":")[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans == ",".join(spans)


def test_contamination_flags_exactly_the_documents_with_benchmark_items(run):
    rows = run.beside_texts(jobs.benchmark_contamination)
    assert (
        rows.contaminated.any()
        and rows.contaminated.tolist() == contains_benchmark_item(run, rows.text)
    )


def test_extracted_page_text_matches_article_element(run):
    rows = (
        run.table("pages")
        .select(["page_id", "html"])
        .to_pandas()
        .merge(run.result(jobs.page_texts).to_pandas())
    )
    articles = (
        "".join(re.findall("(?s)<article>(.*)</article>", markup or ""))
        for markup in rows.html
    )
    assert rows.text.tolist() == [
        " ".join(html.unescape(re.sub("<.*?>", " ", text)).split()) for text in articles
    ]
    assert rows.n_chars.equals(rows.text.str.len()) and len(rows) == len(
        run.table("pages")
    )


def test_outliers_match_low_quality_labels(sample):
    rows = sample.beside_texts(jobs.quality_verdicts).merge(
        sample.table("labels").to_pandas()
    )
    assert not rows.kept[rows.base_failed].any()
    keep_rates = rows[~rows.base_failed].groupby("quality").kept.mean()
    assert keep_rates[0] <= 0.02 and keep_rates[1] >= 0.995


def test_toxicity_model_generalizes_to_held_out_documents(sample):
    rows = sample.beside_texts(jobs.toxicity_scores)
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out].merge(sample.table("labels").to_pandas())
    flag_rates = held_out.groupby("toxic").predicted.mean()
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.4


def test_held_out_labels_do_not_leak_into_toxicity_training(
    spark, sample_dir, monkeypatch
):
    training_ids = []

    def fake_fit(docs_df, labels_df) -> ToxicityModel:
        training_ids.extend(row.doc_id for row in labels_df.collect())
        return ToxicityModel(0.0, {})

    monkeypatch.setattr(jobs, "fit_toxicity", fake_fit)
    jobs.toxicity_scores(spark, sample_dir)
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in training_ids} == {0, 2}


def test_each_stage_consumes_previous_stage_output(run):
    raw, filtered, deduped, clean, mixed, manifest = run.result(stage_results)
    assert {
        tuple(table.column_names) for table in (filtered, deduped, clean, mixed)
    } == {tuple(raw.column_names)}
    filtered, deduped, clean = (
        table.to_pandas().sort_values("doc_id") for table in (filtered, deduped, clean)
    )

    verdicts = run.beside_texts(jobs.quality_verdicts)
    assert filtered.doc_id.tolist() == sorted(verdicts.doc_id[verdicts.kept])
    canonical_indices = sorted(
        set(
            brute_force.hamming_classes(
                list(map(brute_force.simhash, filtered.text)), 2
            )
        )
    )
    assert deduped.doc_id.tolist() == filtered.doc_id.iloc[canonical_indices].tolist()
    assert set(deduped.doc_id) - set(clean.doc_id) == set(
        deduped.doc_id[contains_benchmark_item(run, deduped.text)]
    )
    assert len(raw) > len(filtered) > len(deduped) > len(clean)

    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert set(copy_counts) < set(clean.doc_id) and 1 < max(copy_counts.values()) <= 3
    assert Counter(manifest["doc_id"].to_pylist()) == copy_counts


def test_releasing_intermediate_stages_does_not_change_manifest(spark, odd):
    assert_same_rows(
        corpus_pipeline.run(spark, odd.folder), odd.result(stage_results)[-1]
    )


@pytest.mark.parametrize("job", [*REPORTS, *PAGE_REPORTS], ids=lambda job: job.__name__)
def test_job_preserves_duplicate_rows_and_null_ids(repeated, odd, job):
    actual = repeated.result(job)
    input_table = repeated.table("pages" if job in PAGE_REPORTS else "documents")
    assert Counter(actual.column(0).to_pylist()) == Counter(
        input_table.column(0).to_pylist()
    )
    if job not in (jobs.source_mix, jobs.shard_manifest):
        assert_same_rows(
            actual.filter(actual.column(0).is_valid()),
            pa.concat_tables([odd.result(job)] * 2),
        )


def test_duplicate_rows_do_not_change_pipeline_shards(repeated, odd):
    for actual, expected in list(
        zip(repeated.result(stage_results), odd.result(stage_results))
    )[2:]:
        assert Counter(map(repr, actual.to_pylist())) == Counter(
            map(repr, expected.to_pylist())
        )


def test_empty_input_returns_no_rows(spark, tmp_path_factory):
    folder = write_test_tables(tmp_path_factory, lambda table: table.slice(0, 0))
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda job: job(spark, folder).collect(),
            (corpus_pipeline.run, *REPORTS, *PAGE_REPORTS),
        )
        assert not any(results)
