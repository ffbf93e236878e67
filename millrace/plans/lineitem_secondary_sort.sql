-- Line item (supplier, part) keys sorted, nulls last.
SELECT l_suppkey, l_partkey FROM lineitem ORDER BY l_suppkey NULLS LAST, l_partkey NULLS LAST
