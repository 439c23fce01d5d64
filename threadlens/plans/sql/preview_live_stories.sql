SELECT DISTINCT * FROM stories
WHERE id IN (SELECT DISTINCT id FROM stories WHERE dead IS NOT true AND title <> 'None' ORDER BY id LIMIT 1000)
  AND dead IS NOT true AND title <> 'None'
