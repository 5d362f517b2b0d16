import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from wardlake.session import store

EXTRA_COLUMNS = ", lang string, source string, n_chars long"


def test_each_stage_transforms_previous_stage_output(spark):
    footer = "\n".join(generate_text(5, f"footer {n}", "abcde") for n in range(3))
    texts = {n: generate_text(60, n, "abcde" if n % 2 else "vwxyz") for n in range(400)}
    texts |= {401: f"{texts[1]}\n{footer}", 403: footer, 407: f"{texts[3]} abc"}
    texts |= {405: f"{generate_text(30, 405, 'abcde')}\n{footer}"}
    texts |= {501: None, 503: "", 505: "1 2 3", 507: generate_text(40_000, 0, "abcde")}
    rows = [
        (n, text, "ab"[n % 2], "hot" if n % 3 else None, None)
        for n, text in texts.items()
    ]
    rows += [
        (n, generate_text(30, n, alphabet), None, "hot", 1)
        for n, alphabet in [(600, "αβγδ"), (601, "abcde")]
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:1], EXTRA_COLUMNS), "score", "copies", "topic"
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, "unused"))
        stage_outputs.append(docs)

    assert all(
        df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_outputs[:-1]
    )
    labelled, cleaned, deduplicated, sampled, packed = (
        {r.doc_id: r for r in df.collect()} for df in stage_outputs
    )
    assert (
        labelled.keys() == texts.keys() - {501, 503, 505} | {601}
        and labelled[601].lang == "b"
    )
    assert labelled.keys() - cleaned.keys() == {403} and cleaned[401].text == texts[401]
    assert cleaned[405].text == generate_text(30, 405, "abcde") and cleaned[
        405
    ].n_chars == len(cleaned[405].text)
    assert cleaned.keys() - deduplicated.keys() == {407} and stage_outputs[
        2
    ].count() == len(deduplicated)
    assert (
        0.3 * len(deduplicated) < len(sampled) < 0.9 * len(deduplicated)
        and sampled.keys() < deduplicated.keys()
    )
    assert packed.keys() == sampled.keys()


def test_empty_corpus_yields_no_sequences(spark, tmp_path):
    documents(spark, [], EXTRA_COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
