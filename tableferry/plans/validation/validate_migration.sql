SELECT c.source_count AS source_customers, c.target_count AS target_customers,
       o.source_count AS source_orders, o.target_count AS target_orders,
       c.difference AS rejected_customers, o.difference AS rejected_orders,
       if(c.difference = 0 AND o.difference = 1, 'PASS', 'FAIL') AS validation_status
FROM (FROM {{reconcile_counts}} WHERE entity = 'customers') AS c
POSITIONAL JOIN (FROM {{reconcile_counts}} WHERE entity = 'orders') AS o
