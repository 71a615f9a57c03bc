-- The dump's rows, numbered by all their columns in table order.
SELECT row_number() OVER (ORDER BY dump) AS id, dump.* FROM ${dump_as_read} AS dump
