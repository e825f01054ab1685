"""Reference model that computes the expected rows of each exact-result query, in a method named after the query."""

from __future__ import annotations

import functools
import itertools
from collections import Counter, defaultdict
from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.model import texts
from tests.model.graphs import Graph

expanded_references = functools.cache(texts.expanded_references)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


class PlatformModel:
    def __init__(self, data_dir):
        def read_rows(name):
            return [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            ]

        self.scripts = {row.path: row.source for row in read_rows("scripts")}
        self.catalog = read_rows("catalog_tables")
        self.rules = sorted(read_rows("naming_rules"), key=lambda rule: rule.priority)
        self.tasks = {row.task_id: row for row in read_rows("workflow_tasks")}
        self.links = read_rows("task_links")
        self.params = group_by_key(
            (row.task_id, row)
            for row in sorted(read_rows("task_params"), key=lambda row: row.ord)
        )
        self.attrs = {
            row.node: (row.x, row.y, row.category) for row in read_rows("node_attrs")
        }
        self.exports = list(
            {row.export_id: row for row in read_rows("script_exports")}.values()
        )
        self.exports.sort(key=lambda export: (export.modified_at, export.export_id))
        for export in self.exports:
            export.source, export.error = (
                (None, None) if export.is_deleted else texts.decode(export.content)
            )
        self.newest = {
            export.path: export for export in self.exports if not export.error
        }

        self.places = {}
        for entry in self.catalog:
            parts = entry.table_catalog, entry.table_schema, entry.table_name
            entry.object = ".".join(part for part in parts if part is not None)
            sort_key = parts[0] is not None, parts[0] or "", *parts[1:]
            self.places[entry.object] = min(
                sort_key, self.places.get(entry.object, sort_key)
            )
        self.task_graph = Graph((link.src, link.dst) for link in self.links)
        self.workflows = group_by_key(
            (task.workflow_id, task.task_id) for task in self.tasks.values()
        )

    # Shared helpers

    def target(self, path):
        prefixes = [
            rule.table_prefix for rule in self.rules if rule.path_fragment in path
        ]
        return prefixes[0] + path.split("/")[-1] if prefixes else None

    def upstreams(self, source, **options):
        refs = expanded_references(source, **options) if source is not None else []
        tables = sorted(
            {ref[3] for ref in refs} & self.places.keys(), key=self.places.get
        )
        files = sorted(
            (block, kind, token)
            for block, kind, _, token in refs
            if texts.is_file_source(token)
        )
        return [(table, "table") for table in tables] + [
            (token, "path") for _, _, token in files
        ]

    def reads(self, source, **options):
        return {name for name, _ in self.upstreams(source, **options)}

    def dependencies(self, scripts, **options):
        return [
            (path, name, self.target(path))
            for path, source in scripts.items()
            for name, _ in self.upstreams(source, **options)
        ]

    def table_graph(self, scripts=None, **options):
        return Graph(
            row[1:]
            for row in self.dependencies(
                self.scripts if scripts is None else scripts, **options
            )
        )

    def exported_scripts(self):
        return {
            path: export.source
            for path, export in self.newest.items()
            if not export.is_deleted
        }

    def merged_scripts(self):
        return {
            path: text for path, text in self.scripts.items() if path not in self.newest
        } | self.exported_scripts()

    def per_script(self, extract_rows, numbered=False):
        return [
            (path, index, *row) if numbered else (path, *row)
            for path, source in self.scripts.items()
            if source is not None
            for index, row in enumerate(extract_rows(source))
        ]

    def known_edges(self):
        return [
            (src, dst)
            for src, dst in self.task_graph.edges
            if src in self.tasks and dst in self.tasks
        ]

    def workflow_graphs(self):
        edges = (
            (self.tasks[a].workflow_id, self.tasks[b].workflow_id, (a, b))
            for a, b in self.known_edges()
        )
        internal_edges = group_by_key(
            (src_wf, edge) for src_wf, dst_wf, edge in edges if src_wf == dst_wf
        )
        return {
            workflow: Graph(internal_edges[workflow]) for workflow in self.workflows
        }

    def overrides(self, task):
        return tuple(
            ("task", row.name, row.value)
            for row in self.params[task.task_id]
            if row.value is not None
        )

    def scripted_tasks(self):
        return [
            task for task in self.tasks.values() if task.script_path in self.scripts
        ]

    def inputs(self, path):
        return self.reads(self.scripts[path]) - {self.target(path)}

    def task_needs(self):
        tasks = self.scripted_tasks()
        producers = group_by_key(
            ((task.workflow_id, self.target(task.script_path)), task.task_id)
            for task in tasks
        )
        return [
            (producer, task.task_id, task.workflow_id, name)
            for task in tasks
            for name in self.inputs(task.script_path)
            for producer in producers[task.workflow_id, name]
        ]

    def script_lists(self):
        grouped = group_by_key(
            (task.workflow_id, task.script_path) for task in self.tasks.values()
        )
        lists = {
            key: {path: self.scripts.get(path) for path in set(paths) - {None}}
            for key, paths in grouped.items()
        }
        return {workflow: scripts for workflow, scripts in lists.items() if scripts}

    # Script parsing

    def decode_exports(self):
        return [
            (e.export_id, e.path, e.is_deleted, e.source, e.error) for e in self.exports
        ]

    def widget_params(self):
        return self.per_script(texts.widgets, numbered=True)

    def conf_params(self):
        return self.per_script(texts.confs, numbered=True)

    def declared_params(self):
        return self.per_script(texts.declarations, numbered=True)

    def assignments(self):
        return self.per_script(texts.assignments, numbered=True)

    def placeholder_refs(self):
        declared = self.declared_params()
        return [
            (path, name, ref)
            for path, _, _, name, value in declared
            for ref in texts.extract_placeholders(value)
        ]

    def needed_variables(self):
        def find_required_variables(text):
            return texts.find_required_assignments(
                texts.declarations(text), texts.assignments(text)
            )

        return self.per_script(find_required_variables, numbered=True)

    def resolve_variables(self):
        return self.per_script(texts.variables, numbered=True)

    def variable_errors(self):
        return [
            (path, name, status)
            for path, _, name, _, status in self.resolve_variables()
            if status != "ok"
        ]

    def split_blocks(self):
        return self.per_script(lambda text: enumerate(texts.blocks(text)))

    def from_refs(self):
        return [
            row for row in self.per_script(texts.all_references) if row[2] == "from"
        ]

    def join_refs(self):
        return [
            row for row in self.per_script(texts.all_references) if row[2] == "join"
        ]

    def table_call_refs(self):
        return [
            row
            for row in self.per_script(texts.all_references)
            if row[2] == "table_call"
        ]

    def block_refs(self):
        return set(self.per_script(texts.all_references))

    def clean_block_refs(self):
        return set(self.per_script(lambda text: texts.all_references(text, clean=True)))

    def expand_braces(self):
        return self.per_script(lambda text: expanded_references(text, sql_style=False))

    def expand_sql_vars(self):
        return self.per_script(expanded_references)

    def unexpanded_refs(self):
        blocks = group_by_key(
            ((row[0], row[4]), row[1])
            for row in self.expand_sql_vars()
            if texts.extract_placeholders(row[4])
        )
        return [
            (*key, len(block_numbers), min(block_numbers))
            for key, block_numbers in blocks.items()
        ]

    # Target tables and upstream sources

    def catalog_names(self):
        return [
            (e.table_catalog, e.table_schema, e.table_name, e.object)
            for e in self.catalog
        ]

    def assign_targets(self):
        return [(path, path.split("/")[-1], self.target(path)) for path in self.scripts]

    def rule_coverage(self):
        matches = [
            [rule.priority for rule in self.rules if rule.path_fragment in path]
            for path in self.scripts
        ]
        matched = Counter(itertools.chain(*matches))
        applied = Counter(hits[0] for hits in matches if hits)
        return [
            (
                rule.priority,
                rule.path_fragment,
                matched[rule.priority],
                applied[rule.priority],
            )
            for rule in self.rules
        ]

    def target_audit(self):
        producer_counts = Counter(map(self.target, self.scripts))
        for path, _, target in self.assign_targets():
            if target is None:
                yield path, "no_rule", None
                continue
            if target not in self.places:
                yield path, "not_in_catalog", target
            if producer_counts[target] > 1:
                yield path, "shared_target", target

    def known_tables(self):
        return [row for row in self.per_script(self.upstreams) if row[2] == "table"]

    def path_sources(self):
        return [row for row in self.per_script(self.upstreams) if row[2] == "path"]

    def upstream_objects(self):
        return [
            (path, index + 1, *rest)
            for path, index, *rest in self.per_script(self.upstreams, numbered=True)
        ]

    def near_miss_refs(self):
        by_full_name = group_by_key(
            (entry.object.lower(), entry.object) for entry in self.catalog
        )
        by_short_name = group_by_key(
            (f"{e.table_schema.lower()}.{e.table_name.lower()}", e.object)
            for e in self.catalog
        )
        for path, token in {
            (row[0], row[4])
            for row in self.expand_sql_vars()
            if row[4] not in self.places
        }:
            normalized = token.replace("`", "").rstrip("),'\"").lower()
            matches = dict.fromkeys(by_short_name[normalized], "short") | dict.fromkeys(
                by_full_name[normalized], "full"
            )
            yield from ((path, token, *match) for match in matches.items())

    def comment_only_reads(self):
        return self.per_script(
            lambda text: zip(self.reads(text) - self.reads(texts.strip_comments(text)))
        )

    def path_source_tables(self):
        table_dirs = [
            (entry.storage_path.rstrip("/"), entry.object)
            for entry in self.catalog
            if entry.storage_path
        ]
        for path, name, _ in set(self.path_sources()):
            parts = name.split("`")
            if (
                len(parts) == 3
                and parts[0] in ("parquet.", "delta.")
                and parts[1]
                and not parts[2]
            ):
                location = parts[1].rstrip("/")
                matches = [
                    (-len(d), table)
                    for d, table in table_dirs
                    if d and f"{location}/".startswith(f"{d}/")
                ]
                yield path, name, location, min(matches)[1] if matches else None

    def dependency_table(self):
        return self.dependencies(self.scripts)

    def catalog_usage(self):
        producers = Counter(map(self.target, self.scripts))
        consumers = Counter(name for path in self.scripts for name in self.inputs(path))
        roles = {
            (1, 1): "intermediate",
            (0, 1): "source",
            (1, 0): "final",
            (0, 0): "unused",
        }
        return [
            (
                name,
                producers[name],
                consumers[name],
                roles[name in producers, name in consumers],
            )
            for name in self.places
        ]

    # Table lineage graph

    def minimal_dependencies(self):
        return self.table_graph().reduction()

    def minimal_dependencies_clean(self):
        baseline_edges = self.table_graph().edges
        return [
            (*row, row[:2] not in baseline_edges)
            for row in self.table_graph(clean=True).reduction()
        ]

    def schema_dependencies(self):
        def get_schema(node):
            return node.rpartition(".")[0] if node in self.places else "(other)"

        grouped = group_by_key(
            (tuple(map(get_schema, edge)), state)
            for edge, state in self.table_graph().states().items()
        )
        return [
            (*pair, len(states), states.count("redundant"))
            for pair, states in grouped.items()
        ]

    def root_sources(self):
        graph = self.table_graph()
        roots = [node for node in graph.nodes if not graph.before[node]]
        return [
            (node, root, hops)
            for root in roots
            for node, hops in graph.hops(root).items()
        ]

    def most_depended_objects(self):
        graph = self.table_graph()
        ranked = sorted(
            (-len(graph.hops(node).keys() - {node}), node)
            for node in graph.nodes
            if graph.after[node]
        )
        return [
            (rank, node, len(graph.after[node]), -count)
            for rank, (count, node) in enumerate(ranked[:100], start=1)
        ]

    def script_run_order(self):
        producers = group_by_key((self.target(path), path) for path in self.scripts)
        waves = Graph(
            (p, path)
            for path in self.scripts
            for name in self.inputs(path)
            for p in producers[name]
        ).starts()
        return [(path, self.target(path), waves.get(path, 0)) for path in self.scripts]

    def write_graph(self):
        graphs = {
            "original": self.table_graph(),
            "reduced": self.table_graph().reduced(),
        }
        return [
            (variant, node, graph.after[node])
            for variant, graph in graphs.items()
            for node in graph.nodes
        ]

    # Script export feed

    def optimize_workspace(self):
        return [
            (*edge, state)
            for edge, state in self.table_graph(self.exported_scripts())
            .states()
            .items()
        ]

    def script_variables(self):
        return [
            (
                path,
                path.split("/")[-1],
                self.target(path),
                [variable[:2] for variable in texts.variables(source)],
            )
            for path, source in self.exported_scripts().items()
        ]

    def merge_script_exports(self):
        for path, source in self.merged_scripts().items():
            if path in self.newest:
                yield path, source, self.newest[path].export_id, (
                    "updated" if path in self.scripts else "inserted"
                )
            else:
                yield path, source, None, "untouched"

    def refresh_dependencies(self):
        return self.dependencies(self.merged_scripts())

    def dependency_drift(self):
        before = set(self.dependency_table())
        after = set(self.refresh_dependencies())
        return [
            (*row, "added" if row in after else "removed") for row in before ^ after
        ]

    def change_impact(self):
        changed_targets = {row[2] for row in self.dependency_drift()} - {None}
        graph = self.table_graph(self.merged_scripts())
        hops = graph.hops_from(changed_targets) | dict.fromkeys(changed_targets, 0)
        waves = Graph(
            (src, dst) for src, dst in graph.edges if src in hops and dst in hops
        ).starts()
        return [(node, distance, waves.get(node, 0)) for node, distance in hops.items()]

    def dependency_history(self):
        deduplicated = {
            (export.path, export.modified_at): export
            for export in self.exports
            if not export.error
        }
        histories = group_by_key(
            (e.path, (e.modified_at, self.reads(e.source)))
            for e in deduplicated.values()
        )
        for path, revisions in histories.items():
            open_intervals = {}
            for modified_at, upstreams in [*revisions, (None, set())]:
                for name in open_intervals.keys() - upstreams:
                    revision_times = open_intervals.pop(name)
                    yield path, name, revision_times[0], modified_at, len(
                        revision_times
                    )
                for name in upstreams:
                    open_intervals.setdefault(name, []).append(modified_at)

    def stream_latest_scripts(self):
        return [
            (e.path, e.export_id, e.modified_at, e.is_deleted, e.source)
            for e in self.newest.values()
        ]

    def stream_export_upstreams(self):
        return [
            (e.export_id, name, self.target(e.path), e.path, e.modified_at)
            for e in self.exports
            for name in self.reads(e.source)
        ]

    def stream_export_health(self):
        by_hour = group_by_key(
            (e.modified_at.replace(minute=0, second=0, microsecond=0), e)
            for e in self.exports
        )
        for hour, exports in by_hour.items():
            late_count = sum(
                e.exported_at - e.modified_at > timedelta(hours=1) for e in exports
            )
            yield hour, len(exports), sum(e.is_deleted for e in exports), sum(
                bool(e.error) for e in exports
            ), late_count

    def stream_minimal_dependencies(self):
        return self.table_graph(self.merged_scripts()).reduction()

    # Task graph

    def drop_self_loops(self):
        return [
            (link.src, link.dst, link.listed_at)
            for link in self.links
            if link.src is None or link.src != link.dst
        ]

    def graph_edges(self):
        return self.task_graph.edges

    def graph_nodes(self):
        return zip(self.task_graph.nodes)

    def graph_size(self):
        return [(len(self.task_graph.nodes), len(self.task_graph.edges))]

    def connection_counts(self):
        counts = {
            node: len(self.task_graph.after[node]) for node in self.task_graph.nodes
        }
        return [
            (node, count, f"{node} # of connections: {count}")
            for node, count in counts.items()
        ]

    def edge_endpoints(self):
        nulls = None, None, None
        return [
            (a, b, *self.attrs.get(a, nulls), *self.attrs.get(b, nulls))
            for a, b in self.task_graph.edges
        ]

    def reachability(self):
        return [
            (src, dst, hops)
            for src in self.task_graph.nodes
            for dst, hops in self.task_graph.hops(src).items()
        ]

    def cycle_nodes(self):
        return zip(self.task_graph.cycle_groups())

    def cycle_groups(self):
        return [
            (node, min(group), len(group))
            for node, group in self.task_graph.cycle_groups().items()
        ]

    def transitive_reduction(self):
        return self.task_graph.reduction()

    def node_degrees(self):
        graph = self.task_graph.reduced()
        degrees = {
            node: (len(graph.before[node]), len(graph.after[node]))
            for node in graph.nodes
        }
        return [(node, *pair, sum(pair)) for node, pair in degrees.items()]

    def redundant_edges(self):
        by_state = group_by_key(
            (state, edge) for edge, state in self.task_graph.states().items()
        )
        kept_graph = Graph(by_state["kept"])
        alternate_paths = (
            kept_graph.first_shortest_path(*edge) for edge in by_state["redundant"]
        )
        return [(path[0], path[-1], len(path) - 1, path) for path in alternate_paths]

    def condensed_reduction(self):
        scc_ids = {node: scc_id for node, scc_id, _ in self.cycle_groups()}
        edge_counts = Counter(
            (scc_ids.get(src, src), scc_ids.get(dst, dst))
            for src, dst in self.task_graph.edges
        )
        return [
            (*edge, edge_counts[edge]) for edge in Graph(edge_counts).reduced().edges
        ]

    def execution_waves(self):
        return self.task_graph.starts().items()

    def independent_groups(self):
        components = {
            task: (task, 1) for task in self.tasks
        } | self.task_graph.components()
        return [(node, *component) for node, component in components.items()]

    def refresh_reduced_graph(self):
        latest = max((link.listed_at for link in self.links), default=None)
        old = Graph(
            (link.src, link.dst)
            for link in self.links
            if link.listed_at <= latest - timedelta(days=1)
        ).states()
        changes = (
            (*edge, old.get(edge, "absent"), state)
            for edge, state in self.task_graph.states().items()
        )
        return [change for change in changes if change[2] != change[3]]

    def stream_graph_edges(self):
        timestamps = group_by_key(
            ((link.src, link.dst), link.listed_at) for link in self.links
        )
        return [
            (*edge, min(timestamps[edge]), max(timestamps[edge]))
            for edge in self.task_graph.edges
        ]

    def stream_connection_counts(self):
        daily_links = {
            (link.listed_at.date(), link.src, link.dst) for link in self.links
        }
        counts = Counter(
            row[:2] for row in daily_links if row[1:] in self.task_graph.edges
        )
        return [(*key, count) for key, count in counts.items()]

    # Workflows

    def simplify_task_lists(self):
        states = Graph(self.known_edges()).states()
        upstreams = group_by_key(
            ((dst, state == "redundant"), src)
            for (src, dst), state in sorted(states.items())
        )
        for task_id, task in self.tasks.items():
            yield task_id, task.workflow_id, task.task_key, upstreams[
                task_id, False
            ], upstreams[task_id, True]

    def workflow_summary(self):
        for workflow, graph in self.workflow_graphs().items():
            tasks, state_counts, waves = (
                self.workflows[workflow],
                Counter(graph.states().values()),
                graph.starts(),
            )
            wave_sizes = Counter(waves.get(task, 0) for task in tasks)
            stats = (
                (True, None, None)
                if state_counts["cyclic"]
                else (False, len(wave_sizes), max(wave_sizes.values()))
            )
            yield workflow, len(tasks), len(graph.edges), state_counts[
                "redundant"
            ], *stats

    def critical_path(self):
        def get_duration(task):
            return max(self.tasks[task].duration_s or 0, 0)

        for workflow, graph in self.workflow_graphs().items():
            if not graph.cyclic_edges():
                starts, downstream_times = graph.starts(
                    get_duration
                ), graph.reversed().starts(get_duration)
                finishes = {
                    task: starts.get(task, 0) + get_duration(task)
                    for task in self.workflows[workflow]
                }
                makespan = max(finishes.values())
                for task, finish in finishes.items():
                    slack = makespan - finish - downstream_times.get(task, 0)
                    yield task, workflow, starts.get(task, 0), finish, slack, slack == 0

    def workflow_dependencies(self):
        edge_counts = Counter(
            (self.tasks[a].workflow_id, self.tasks[b].workflow_id)
            for a, b in self.known_edges()
        )
        return [
            (*edge, edge_counts[edge], state)
            for edge, state in Graph(edge_counts).states().items()
        ]

    def task_variables(self):
        return [
            (task.task_id, index, *variable)
            for task in self.tasks.values()
            for index, variable in enumerate(
                texts.variables(
                    self.scripts.get(task.script_path) or "", self.overrides(task)
                )
            )
        ]

    def task_upstreams(self):
        for task in self.scripted_tasks():
            source = self.scripts[task.script_path]
            for name in self.reads(source, overrides=self.overrides(task)):
                yield task.task_id, name, name in self.reads(source)

    def derive_task_links(self):
        return [
            (
                src,
                dst,
                self.tasks[src].workflow_id,
                on_cycle,
                (src, dst) in self.task_graph.edges,
            )
            for src, dst, on_cycle in Graph(
                dep[:2] for dep in self.task_needs()
            ).reduction()
        ]

    def missing_task_links(self):
        return [
            dep
            for dep in self.task_needs()
            if dep[1] not in self.task_graph.hops(dep[0])
        ]

    def unneeded_task_links(self):
        graph = self.table_graph()
        targets = {
            task.task_id: self.target(task.script_path)
            for task in self.scripted_tasks()
        }
        for src, dst in self.task_graph.edges:
            src_table = targets.get(src)
            dst_table = targets.get(dst)
            if (
                None not in (src_table, dst_table)
                and src_table != dst_table
                and dst_table not in graph.hops(src_table)
            ):
                yield src, dst, src_table, dst_table

    def validate_listed_workflows(self):
        unresolved = {row[0] for row in self.variable_errors()}
        no_target = {
            path for path, _, target in self.dependency_table() if target is None
        }
        for workflow, scripts in self.script_lists().items():
            graph = self.table_graph(scripts)
            error_counts = (
                list(scripts.values()).count(None),
                len(unresolved & scripts.keys()),
                len(no_target & scripts.keys()),
            )
            has_cycle = bool(graph.cyclic_edges())
            accepted = not (any(error_counts) or has_cycle)
            yield workflow, len(scripts), *error_counts, len(graph.nodes), len(
                graph.edges
            ), has_cycle, accepted

    def optimize_listed_workflows(self):
        script_lists = self.script_lists()
        accepted = [
            result[0] for result in self.validate_listed_workflows() if result[-1]
        ]
        return [
            (key, *edge)
            for key in accepted
            for edge in self.table_graph(script_lists[key]).reduced().edges
        ]

    def complete_script_lists(self):
        producers = group_by_key((self.target(path), path) for path in self.scripts)
        upstream_graph = Graph(
            (path, p)
            for path in self.scripts
            for name in self.inputs(path)
            for p in producers[name]
        )
        scheduled_paths = {task.script_path for task in self.tasks.values()}
        return [
            (workflow, path, self.target(path), hops, path in scheduled_paths)
            for workflow, scripts in self.script_lists().items()
            for path, hops in upstream_graph.hops_from(scripts).items()
            if path not in scripts
        ]

    def workflow_speedup(self):
        def get_duration(task):
            return max(self.tasks[task].duration_s or 0, 0)

        def compute_makespan(graph, tasks):
            starts = graph.starts(get_duration)
            return (
                None
                if graph.cyclic_edges()
                else max(starts.get(task, 0) + get_duration(task) for task in tasks)
            )

        scripted = {task.task_id for task in self.scripted_tasks()}
        derived = group_by_key((row[2], row[:2]) for row in self.derive_task_links())
        for workflow, declared in self.workflow_graphs().items():
            if scripted.intersection(tasks := self.workflows[workflow]):
                proposed = Graph(
                    derived[workflow]
                    + [edge for edge in declared.edges if not scripted.issuperset(edge)]
                )
                old = compute_makespan(declared, tasks)
                new = compute_makespan(proposed, tasks)
                saved = None if None in (old, new) else old - new
                yield workflow, len(declared.edges), len(proposed.edges), sum(
                    map(get_duration, tasks)
                ), old, new, saved
