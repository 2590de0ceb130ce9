-- The hits of the eligible sessions, flat and numbered by segment.
-- uses: eligible
SELECT *, (count(*) FILTER (is_search) OVER (PARTITION BY sid ORDER BY hit_number NULLS FIRST)) AS segment,
  max(hit_number) OVER (PARTITION BY sid) AS last_hit
FROM (
  SELECT
    sid, fullvisitorid, visitid, date, place,
    hit.hitNumber AS hit_number,
    hit.page.pagePath AS page_path,
    hit.ecommerceAction.action_type AS action_type,
    coalesce(hit.eventInfo.eventCategory = 'search', false) AS is_search,
    hit.eventInfo.eventLabel AS label,
    hit.product AS products,
    coalesce(list_bool_or([p.isClick FOR p IN hit.product]), false) AS has_click,
    coalesce(list_bool_or([p.productSku <> '' FOR p IN hit.product]), false) AS has_products
  FROM (SELECT *, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place FROM eligible)
)
