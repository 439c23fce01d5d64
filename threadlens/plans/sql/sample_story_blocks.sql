SELECT * FROM stories WHERE {{passes(floor(id / 1000)::BIGINT, 0.5, blocks)}}
