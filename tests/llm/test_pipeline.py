"""End-to-end tests of each corpus pipeline stage on typical, edge-case and empty input."""

import shutil

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import get_file_mtimes


@pytest.fixture(scope="module")
def workdir(spark, supplied, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, supplied, str(output_dir))
    return output_dir


def read_stage_output(workdir, stage: str) -> pd.DataFrame:
    return pd.read_parquet(max((workdir / stage).iterdir()))


def test_each_stage_processes_previous_stage_output(workdir, supplied):
    docs, labels = (
        pd.read_parquet(f"{supplied}/{t}.parquet") for t in ("documents", "labels")
    )
    filtered, stripped, deduped, clean, packed = (
        read_stage_output(workdir, n) for n, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(df.columns) == list(docs.columns)
        for df in (filtered, stripped, deduped, clean)
    )

    junk_pass_rate, good_pass_rate = (
        labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    )
    assert junk_pass_rate < 0.03 and good_pass_rate > 0.99

    def max_line_frequency(df: pd.DataFrame) -> int:
        lines = df.text.str.split("\n").map(set).explode()
        return lines[lines.str.len() >= 40].value_counts().max()

    assert sorted(stripped.doc_id) == sorted(filtered.doc_id)
    assert max_line_frequency(stripped) < 5 < max_line_frequency(filtered)
    assert (stripped.n_chars == stripped.text.str.len()).all()

    assert set(deduped.doc_id) < set(stripped.doc_id) and deduped.text.is_unique
    assert len(deduped) > 0.9 * stripped.text.nunique()

    def normalize_text(texts: pd.Series) -> pd.Series:
        return texts.str.lower().str.findall(r"\w+").str.join(" ")

    items = normalize_text(pd.read_parquet(f"{supplied}/benchmark.parquet").text)
    is_contaminated = normalize_text(deduped.text).map(
        lambda text: any(item in text for item in items)
    )
    assert is_contaminated.any() and set(clean.doc_id) == set(
        deduped.doc_id[~is_contaminated]
    )

    assert set(packed.doc_id) == set(clean.doc_id)
    assert (packed.ids.map(len) == 4 * packed.length).all()


def test_resume_reruns_only_incomplete_stage(spark, supplied, workdir, tmp_path):
    resume_dir = shutil.copytree(workdir, tmp_path / "stopped")
    (resume_dir / "packing" / "attempt-0" / "_SUCCESS").unlink()
    mtimes_before = get_file_mtimes(resume_dir)
    resumed = corpus_pipeline.run(spark, supplied, str(resume_dir))
    assert resumed.count() == len(read_stage_output(workdir, "packing"))
    written = get_file_mtimes(resume_dir).items() - mtimes_before.items()
    assert all("packing/attempt-1" in path for path, _ in written)
    with pytest.raises(ValueError, match="other settings"):
        corpus_pipeline.run(spark, "other tables", str(resume_dir))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(20_000), []], ids=["odd", "empty"]
)
def test_all_stages_handle_edge_case_input(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pd.DataFrame({"doc_id": [9004], "quality": [1]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    benchmark = pd.DataFrame(
        {"item_id": [1, 2], "text": [generate_prose(904, 50), None]}
    )
    benchmark.to_parquet(tmp_path / "benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    clean = read_stage_output(tmp_path / "work", "decontamination")
    assert (clean[CONFLICTING_COLUMNS] == "extra").all(axis=None)
    expected_texts = {text for _, text in rows if text and text.strip()} - {
        generate_prose(904, 50)
    }
    assert sorted(clean.text) == sorted(expected_texts)
    assert packed.filter("start = 0").count() == len(expected_texts)
