-- uses: category_competition
SELECT row_number() OVER (ORDER BY avg_bidders DESC, item_category)::INTEGER AS place, *
FROM category_competition
QUALIFY place <= 5
