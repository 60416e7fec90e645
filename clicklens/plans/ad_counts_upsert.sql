-- Stored counts merged with the absolute totals of touched keys equal the counts over the whole log.
{{ad_user_click_count}}
