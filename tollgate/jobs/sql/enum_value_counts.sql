-- Every value of every enumerated column, with its count and whether it is accepted.
SELECT 'vehicles' AS table_name, 'fuel_type' AS column_name, fuel_type AS value, count(*) AS rows, CASE WHEN fuel_type IS NULL THEN NULL ELSE fuel_type IN ('Gasoline', 'Diesel', 'Electric', 'Hybrid') END AS accepted FROM vehicles GROUP BY fuel_type
UNION ALL
SELECT 'vehicles' AS table_name, 'transmission' AS column_name, transmission AS value, count(*) AS rows, CASE WHEN transmission IS NULL THEN NULL ELSE transmission IN ('Manual', 'Automatic', 'CVT') END AS accepted FROM vehicles GROUP BY transmission
UNION ALL
SELECT 'spare_parts' AS table_name, 'category' AS column_name, category AS value, count(*) AS rows, CASE WHEN category IS NULL THEN NULL ELSE category IN ('AC System', 'Brakes', 'Cooling', 'Electrical', 'Engine', 'Suspension', 'Tires', 'Transmission') END AS accepted FROM spare_parts GROUP BY category
UNION ALL
SELECT 'spare_parts' AS table_name, 'unit' AS column_name, unit AS value, count(*) AS rows, CASE WHEN unit IS NULL THEN NULL ELSE unit IN ('pcs', 'liter', 'set', 'meter', 'can') END AS accepted FROM spare_parts GROUP BY unit
UNION ALL
SELECT 'service_orders' AS table_name, 'service_type' AS column_name, service_type AS value, count(*) AS rows, CASE WHEN service_type IS NULL THEN NULL ELSE service_type IN ('Periodic', 'Repair', 'Body & Paint', 'PDI', 'Recall') END AS accepted FROM service_orders GROUP BY service_type
UNION ALL
SELECT 'service_orders' AS table_name, 'status' AS column_name, status AS value, count(*) AS rows, CASE WHEN status IS NULL THEN NULL ELSE status IN ('Open', 'In Progress', 'Completed', 'Cancelled') END AS accepted FROM service_orders GROUP BY status
UNION ALL
SELECT 'service_orders' AS table_name, 'technician_level' AS column_name, technician_level AS value, count(*) AS rows, CASE WHEN technician_level IS NULL THEN NULL ELSE technician_level IN ('Junior', 'Senior', 'Master') END AS accepted FROM service_orders GROUP BY technician_level
UNION ALL
SELECT 'service_order_items' AS table_name, 'item_type' AS column_name, item_type AS value, count(*) AS rows, CASE WHEN item_type IS NULL THEN NULL ELSE item_type IN ('Part', 'Labor', 'Fluid', 'Consumable') END AS accepted FROM service_order_items GROUP BY item_type
UNION ALL
SELECT 'sales_orders' AS table_name, 'sale_type' AS column_name, sale_type AS value, count(*) AS rows, CASE WHEN sale_type IS NULL THEN NULL ELSE sale_type IN ('Cash', 'Credit', 'Leasing') END AS accepted FROM sales_orders GROUP BY sale_type
UNION ALL
SELECT 'sales_orders' AS table_name, 'fuel_type' AS column_name, fuel_type AS value, count(*) AS rows, CASE WHEN fuel_type IS NULL THEN NULL ELSE fuel_type IN ('Gasoline', 'Diesel', 'Electric', 'Hybrid') END AS accepted FROM sales_orders GROUP BY fuel_type
UNION ALL
SELECT 'warranty_claims' AS table_name, 'claim_status' AS column_name, claim_status AS value, count(*) AS rows, CASE WHEN claim_status IS NULL THEN NULL ELSE claim_status IN ('Submitted', 'Approved', 'Rejected', 'Paid') END AS accepted FROM warranty_claims GROUP BY claim_status
UNION ALL
SELECT 'warranty_claims' AS table_name, 'claim_type' AS column_name, claim_type AS value, count(*) AS rows, CASE WHEN claim_type IS NULL THEN NULL ELSE claim_type IN ('Parts', 'Labor', 'Both') END AS accepted FROM warranty_claims GROUP BY claim_type
