SELECT id, count(*) AS versions, min(received_at) AS first_received, max(received_at) AS last_received,
       min({'t': received_at, 'p': preco_unid}).p AS first_price,
       max({'t': received_at, 'p': preco_unid}).p AS last_price
FROM (SELECT DISTINCT * FROM launch_records)
GROUP BY id HAVING count(*) >= 2
