import pytest

import corpus_pipeline
from tallybook.llm import queries
from tests.llm.support import write_corpus
from tests.support import assert_matches_sql, data_folder

EXPECTED_SCHEMAS = {
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double,n_subwords:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.predicted_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.top_inner_products: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.piece_ids: "doc_id:bigint,n_ids:bigint,ids:array<int>,round_trip:boolean",
    queries.personal_data: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,"
    "spans:string",
    queries.near_copies: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.balanced_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    **dict.fromkeys(
        [queries.packed_pieces, corpus_pipeline.run],
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint",
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result.collect() == []


@pytest.mark.parametrize(
    "job",
    [queries.exact_copies, queries.top_inner_products],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, job):
    assert_matches_sql(spark, job, data_folder("sf0.1"))
