WITH RECURSIVE loads AS (
    SELECT DISTINCT shipment_id, po_id FROM fact_shipments
), reached AS (
    SELECT po_id, po_id AS origin FROM loads
    UNION
    SELECT other.po_id, origin
    FROM reached JOIN loads USING (po_id) JOIN loads AS other USING (shipment_id)
    WHERE origin < other.po_id
), members AS (
    SELECT po_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT po_id, group_id, group_orders, group_shipments
FROM members
NATURAL JOIN (
    SELECT group_id, count(DISTINCT po_id) AS group_orders, count(DISTINCT shipment_id) AS group_shipments
    FROM members NATURAL JOIN loads
    GROUP BY ALL
)
