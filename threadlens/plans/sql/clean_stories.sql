SELECT DISTINCT *
FROM stories
WHERE dead IS NOT true
  AND title <> 'None'
  AND NOT ((url IS NULL OR url = 'NONE') AND (text IS NULL OR text = 'None'))
