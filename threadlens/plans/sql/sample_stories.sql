SELECT * FROM stories WHERE {{passes(id, 0.1, stories)}}
