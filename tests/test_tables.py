from cinder.plans import records
from oracle import assert_matches


def test_record_word_count_oracle(spark, sf001):
    assert_matches(records.record_word_count(spark, sf001), sf001, records.RECORD_WORD_COUNT_SQL)
