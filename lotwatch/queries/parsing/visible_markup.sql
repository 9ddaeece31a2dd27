-- Pages without scripts and comments. The statements built on this assume the site's usual, balanced markup.
SELECT page_id, url, fetched_at, contains(url, '?item=') AS is_item_page,
    regexp_replace(html, '(?s)<script.*?</script>|<!--.*?-->', '', 'g') AS markup
FROM snapshots
