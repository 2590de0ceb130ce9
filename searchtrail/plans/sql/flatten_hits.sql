-- uses: all_hits
SELECT
  fullvisitorid, visitid, date,
  hit.hitNumber AS hit_number,
  hit.page.pagePath AS page_path,
  hit.eventInfo.eventCategory AS event_category,
  hit.ecommerceAction.action_type AS action_type,
  CASE WHEN event_category = 'search' THEN hit.eventInfo.eventLabel END AS search_label,
  coalesce(hit.product, []) AS products
FROM all_hits
