SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(list_filter(regexp_split_to_array(value, '[ \t\r\n]+'), lambda x: x <> '')) AS word FROM text_lines)
GROUP BY word
