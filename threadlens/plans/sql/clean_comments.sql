SELECT DISTINCT *
FROM comments
WHERE dead IS NOT true
  AND text <> 'None'
