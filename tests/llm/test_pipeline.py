import re
from collections import Counter

import corpus_pipeline
from pricetide.llm.corpus import read_table
from pricetide.llm.vocabulary import load_vocabulary, load_model
from pricetide.session import materialize
from tests.llm.support import EDGE_CASE_TEXTS, table, add_conflicting_columns
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_simhash import all_pairs_components, plain_simhash

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, data_dir: str) -> list[list]:
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert outputs[-1].dtypes == docs.dtypes
        outputs.append(materialize(stage(spark, outputs[-1], data_dir), name))
    return [df.orderBy("doc_id").collect() for df in outputs]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tokenizer_file
):
    stage_rows = run_stages(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    raw, non_toxic, line_deduped, doc_deduped, mixed, encoded = stage_rows

    toxic_ids = {
        row.doc_id for row in raw if re.search(r"(?s)\bidiot\b.*\bmoron\b", row.text)
    }
    assert toxic_ids and not toxic_ids & {row.doc_id for row in non_toxic}
    assert set(non_toxic) < set(raw) and len(non_toxic) > 0.85 * len(raw)

    expected_texts = reference_line_dedup([row.text for row in non_toxic], window=3)
    assert [(row.text, row.n_chars) for row in line_deduped] == [
        (t, len(t)) for t in expected_texts if t.strip()
    ]

    component_ids = all_pairs_components(
        [plain_simhash(row.text) for row in line_deduped]
    )
    assert (
        doc_deduped
        == [line_deduped[i] for i in sorted(set(component_ids))]
        != line_deduped
    )

    assert set(mixed) < set(doc_deduped)
    model = load_model(load_vocabulary(tokenizer_file()).content)
    assert [row[:2] for row in encoded] == [
        (row.doc_id, model.encode(row.text)) for row in mixed
    ]


def test_all_stages_handle_edge_case_rows_and_extra_columns(
    spark, tmp_path, tokenizer_file
):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long text " * 50_000])
    ]
    rows += [rows[4], (None, "no id", "en", "web", 5)]
    table(spark, "doc_id long, toxic int", [(0, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *_, mixed, encoded = run_stages(
        spark,
        add_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)),
        str(tmp_path),
    )
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert encoded and all(row.decodes_to_text for row in encoded)


def test_empty_corpus_produces_no_tokens(spark, tmp_path, tokenizer_file):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and "ids" in encoded_df.columns
