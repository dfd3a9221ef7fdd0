-- The questions that hold a chart or a report keyword.
SELECT message_id,
       regexp_matches(lower(coalesce(question, '')),
                      'chart|graph|plot|visual|圖|グラフ|可視化|チャート') AS wants_chart,
       regexp_matches(lower(coalesce(question, '')),
                      'report|pdf|export|報告|匯出|レポート|エクスポート') AS wants_report
FROM chat_messages
