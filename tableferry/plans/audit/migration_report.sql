SELECT source_customers, target_customers, rejected_customers,
       source_orders, target_orders, rejected_orders,
       (SELECT count(*) FROM {{duplicate_groups}}) AS duplicate_customer_groups,
       (SELECT count(*) FROM {{rejected_orphans}}) AS orphan_orders,
       (SELECT count(*) FROM {{lost_dates}}) AS lost_dates,
       (SELECT count(*) FROM {{lost_amounts}}) AS lost_amounts,
       (SELECT count(*) FROM {{lost_emails}}) AS lost_emails,
       (SELECT count(*) FROM {{lost_phones}}) AS lost_phones,
       validation_status
FROM {{validate_migration}}
